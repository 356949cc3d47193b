"""What the versioned store keeps: layers by version, and the erasure of employees.

A new version of the warehouse leaves the folders of earlier ones on disk, and some of
them are still in use.  Storage rules need to know which can go; a person's right to be
forgotten needs them gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import parse_int_id
from starloom.operators import without_ids
from starloom.plans.marts import mart_employee_flat
from starloom.plans.warehouse import Warehouse, read_warehouse

ERASED_LAYERS = ("staging", "dim_employee", "fact_hr", "mart_employee_flat")


def stored_layers(store, group: str) -> DataFrame:
    """(version, layer, row_count, needed) of every layer folder that ``group`` stores.

    Versions count from 1, the oldest.  A layer is needed if the newest version reads
    it, also where an earlier version wrote it.
    """
    spark = store.spark
    unneeded = set(store.unneeded_tables(group))
    rows = None
    for number, version in enumerate(store.versions(group), 1):
        for layer in store.tables(group, version):
            counted = store.read_version(group, version, layer).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(number).alias("version"), F.lit(layer).alias("layer"), "row_count",
                F.lit((version, layer) not in unneeded).alias("needed"))
            rows = counted if rows is None else rows.unionByName(counted)
    return rows if rows is not None else spark.createDataFrame(
        [], "version int, layer string, row_count long, needed boolean")


def erase_employees(store, wh: Warehouse, erased: DataFrame) -> DataFrame:
    """Remove employees from every layer of ``wh`` and from all its stored versions.

    ``erased`` holds their ids as ``emp_id`` (integers).  Staged rows go if their id has
    such a value, leading zeros or not; so do the employee members, fact rows and
    rejected rows.  All other rows keep their values and keys, and unchanged tables are
    carried forward.  The flat mart is stored with the warehouse.  Once the new version
    is committed, the folders that it does not need are deleted.

    Returns (layer, rows_before, rows_removed, rows_left) of the staging layer, the
    employee dimension, the fact and the flat mart.  Raises if older versions remain that
    another process wrote, since this one may not delete them.
    """
    ids = erased.select(F.col("emp_id").cast("int").alias("erased_id"))

    def without(df: DataFrame, id) -> DataFrame:
        return without_ids(df, id, ids)

    before = dict(wh.publication.row_counts)
    before.setdefault("mart_employee_flat", before["fact_hr"])
    rewritten = {
        "staging": lambda: without(wh.staging, parse_int_id("emp_id")),
        "dim_employee": lambda: without(wh.dims.employee, F.col("emp_id")),
        "fact_hr": lambda: without(wh.fact, F.col("emp_id")),
        "fact_rejects": lambda: without(wh.rejects, parse_int_id("emp_id")),
    }
    tx = store.begin(wh.group)
    try:
        for name in before:
            if name in rewritten:
                tx.write(name, rewritten[name]())
            elif name != "mart_employee_flat":
                tx.keep(name, wh.publication)
        written = Warehouse(staging=None, dims=wh.dims, fact=store.spark.read.parquet(tx.paths["fact_hr"]), rejects=None)
        tx.write("mart_employee_flat", mart_employee_flat(written))
    except BaseException:
        tx.abort()
        raise
    after = tx.commit().row_counts
    if left := store.drop_unneeded(wh.group):
        raise RuntimeError(f"erased rows remain in folders that another process wrote: {left}")
    return store.spark.createDataFrame(
        [(layer, before[layer], before[layer] - after[layer], after[layer]) for layer in ERASED_LAYERS],
        "layer string, rows_before long, rows_removed long, rows_left long")


def publish_with_flat_mart(store, group: str) -> Warehouse:
    """Add the flat mart to the newest version of ``group``, whose other tables are carried forward."""
    wh = read_warehouse(store, group)
    tx = store.begin(group)
    try:
        for name in wh.publication.row_counts:
            tx.keep(name, wh.publication)
        tx.write("mart_employee_flat", mart_employee_flat(wh))
    except BaseException:
        tx.abort()
        raise
    tx.commit()
    return read_warehouse(store, group)
