"""Session helpers: where jobs keep their working and published tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WAREHOUSE_DIR_CONF = "starloom.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor must be able to read what one task wrote there, so a
    machine-local temporary folder is never used as a fallback.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return configured.rstrip("/")


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Root folder of the warehouse built from the tables in ``source_dir``.

    ``starloom.warehouse.dir`` overrides the default, which lies under the
    shared checkpoint folder.  Each input folder gets its own sub-folder.
    """
    base = spark.conf.get(WAREHOUSE_DIR_CONF, None) or f"{shared_dir(spark)}/starloom"
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{digest}"


def table_path(source_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside an input folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def in_parallel(*steps):
    """Run independent driver-side steps (each submitting Spark jobs) concurrently.

    Spark schedules jobs from several threads side by side, so small
    independent jobs overlap instead of queueing.  Returns the results in
    order; the first exception is raised after all steps finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(s) for s in steps]
        return [f.result() for f in futures]
