"""Builds shared by the queries of one session.

Most reports read the same dimensions and fact.  The first report that needs
them for an input folder builds and publishes the warehouse once; later
reports in the same application read the published tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.plans.warehouse import Warehouse, write_warehouse
from starloom.session import warehouse_root
from starloom.sources.staging import read_table
from starloom.sources.store import DatasetStore

_BUILDS: dict[tuple[str, str], Warehouse] = {}


def store_for(spark: SparkSession, source_dir: str) -> DatasetStore:
    """The versioned store that holds everything built from ``source_dir``."""
    return DatasetStore(spark, warehouse_root(spark, source_dir))


def _key(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, warehouse_root(spark, source_dir))


def remember(spark: SparkSession, source_dir: str, wh: Warehouse) -> None:
    """Let later reports of this application read ``wh``, a complete build of ``source_dir``."""
    _BUILDS[_key(spark, source_dir)] = wh


def forget(spark: SparkSession, source_dir: str) -> None:
    """Make the next report rebuild from ``source_dir`` (after its tables changed)."""
    _BUILDS.pop(_key(spark, source_dir), None)


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from ``source_dir``'s extract, built at most once per application."""
    key = _key(spark, source_dir)
    wh = _BUILDS.get(key)
    if wh is None:
        staging = read_table(spark, source_dir, "hr_raw")
        wh = write_warehouse(store_for(spark, source_dir), staging, group="shared",
                             copy_staging=False, verify=False)
        _BUILDS[key] = wh
    return wh
