"""Lasting views: the published datasets by name, over whatever the warehouse holds now.

A view is stored as its name and the warehouse it belongs to.  Opening it reads
the newest version of that warehouse, so any later session reports without a
build, and every new load shows without the views being defined again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.plans.hr_model import PUBLISHED_DATASETS
from starloom.plans.marts import published_datasets
from starloom.plans.warehouse import read_warehouse


def store_views(store, warehouse: str, group: str = "views") -> None:
    """Define all published datasets as views over ``warehouse``, in place of earlier views."""
    tx = store.begin(group)
    try:
        tx.write("views", store.spark.createDataFrame(
            [(name, warehouse) for name in PUBLISHED_DATASETS], "view_name string, warehouse string").coalesce(1))
    except BaseException:
        tx.abort()
        raise
    tx.commit()


def open_views(store, group: str = "views", register: bool = True) -> dict[str, DataFrame]:
    """The stored views by name; ``register`` also names them for the session's SQL."""
    found = {}
    for warehouse, names in _by_warehouse(store, group).items():
        datasets = published_datasets(read_warehouse(store, warehouse))
        found |= {name: datasets[name] for name in names}
    if register:
        for name, df in found.items():
            df.createOrReplaceTempView(name)
    return found


def _by_warehouse(store, group: str) -> dict[str, list[str]]:
    names: dict[str, list[str]] = {}
    for row in store.read(group, "views").orderBy("view_name").collect():
        names.setdefault(row["warehouse"], []).append(row["view_name"])
    return names
