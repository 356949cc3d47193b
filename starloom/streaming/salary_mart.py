"""The salary mart by state, kept current while delivery files stream in.

Spark keeps one state per employee: the newest record seen, and what it adds to the
mart.  A newer record withdraws that and adds its own, so whoever moves or gets other
pay leaves the old group; an older or repeated one changes nothing.  The stream starts
from the fact of the stored extract: what an employee adds there is looked up when their
first record arrives, so that state is kept for delivered employees only.

Withdrawing a salary can change a group's minimum or maximum, so the mart is computed
from a ledger of how many fact rows pay which salary in which group.  Every batch
publishes a new ledger and mart under its batch number, and a batch that is replayed
after a failure is recognised by it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from starloom.plans.deliveries import parse_deliveries, staged_lines
from starloom.plans.hr_model import AGE_BAND_SEED, GENDER_SEED, SALARY_BAND_SEED
from starloom.plans.incremental import misfit
from starloom.plans.warehouse import Warehouse, clean_extract

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_PLACE = ["state", "region", "cents"]
_BEFORE_ALL = -2 ** 63


class LatestPay(StatefulProcessor):
    """Keeps each employee's newest record, and emits what it changes in the ledger."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._latest = handle.getValueState("latest", "at bigint, line_no bigint, file_name string, pay string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest = max(rows, key=lambda r: (r.at, r.line_no, r.file_name))
        known = self._latest.get() if self._latest.exists() else (
            _BEFORE_ALL, 0, "", newest.start)  # the extract is older than every delivery
        if (newest.at, newest.line_no, newest.file_name) <= tuple(known[:3]):
            return
        self._latest.update((newest.at, newest.line_no, newest.file_name, newest.pay))
        for entries, sign in ((known[3], -1), (newest.pay, 1)):
            for entry in json.loads(entries):
                yield Row(state=entry["state"], region=entry.get("region"), cents=entry["cents"], rows=sign * entry["rows"])

    def close(self) -> None:
        """Nothing is held open."""


def _between(value, seed):
    return reduce(lambda a, b: a | b, [value.between(low, high) for _, low, high in seed])


def delivered_pay(stream: DataFrame) -> DataFrame:
    """Each delivered record with an integer id: when it was extracted, and what it adds to the mart.

    A record that would not reach the fact adds nothing.
    """
    staged = staged_lines(parse_deliveries(stream), keep=("extracted_at",))
    keep = ["extracted_at", "line_no", "file_name"]
    clean = clean_extract(staged.withColumn("misfit", misfit()), keep=[*keep, "misfit"])
    loaded = (
        ~F.col("misfit") & F.col("salary").isNotNull() & F.col("c_hire_date").isNotNull()
        & F.col("c_birth_date").isNotNull() & F.col("c_state").isNotNull() & F.col("c_city").isNotNull()
        & F.col("c_gender").isin([code for code, _ in GENDER_SEED])
        & _between(F.col("c_age"), AGE_BAND_SEED) & _between(F.col("c_salary"), SALARY_BAND_SEED))
    entry = F.struct(
        F.col("c_state").alias("state"), F.col("c_region").alias("region"),
        (F.col("c_salary").cast("decimal(12,2)") * 100).cast("bigint").alias("cents"), F.lit(1).cast("bigint").alias("rows"))
    return clean.filter("c_emp_id is not null").select(
        F.col("c_emp_id").alias("rec_id"), F.unix_micros(F.col("extracted_at").cast("timestamp")).alias("at"),
        "line_no", "file_name",
        F.when(F.coalesce(loaded, F.lit(False)), F.to_json(F.array(entry))).otherwise("[]").alias("pay"))


def _fact_pay(wh: Warehouse) -> DataFrame:
    """How many fact rows pay each employee which salary in which group."""
    places = wh.dims.location.select("location_key", "region", "state_key").join(
        wh.dims.state.select("state_key", "state"), "state_key")
    return wh.fact.join(places, "location_key").groupBy(
        F.col("emp_id").alias("rec_id"), "state", "region", (F.col("salary") * 100).cast("bigint").alias("cents")
    ).agg(F.count(F.lit(1)).alias("rows"))


def _publish(store, group: str, changes: DataFrame | None, batch: int, start: DataFrame | None = None) -> None:
    """One version with the ledger after ``changes``, or at the ``start``, and the mart that follows from it."""
    tx = store.begin(group)
    try:
        if start is None:
            tx.keep("start", store.latest(group))
        else:
            changes = tx.write("start", start).select(F.inline("entries"))
        ledger = tx.write("ledger", changes.groupBy(*_PLACE).agg(F.sum("rows").alias("rows")).filter("rows <> 0"))
        pay = (F.col("cents") / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,2)")
        total, headcount = F.sum(pay * F.col("rows")).cast("decimal(22,2)"), F.sum("rows")
        tx.write("mart_salary_by_state", ledger.groupBy("state", "region").agg(
            headcount.alias("headcount"), F.round(total / headcount, 2).cast("decimal(16,2)").alias("avg_salary"),
            F.min(pay).alias("min_salary"), F.max(pay).alias("max_salary"), total.alias("total_payroll")))
        tx.record_count("batch", batch)
    except BaseException:
        tx.abort()
        raise
    tx.commit()


def start_salary_mart(stream: DataFrame, wh: Warehouse, store, checkpoint: str, group: str = "live_salary_mart",
                      once: bool = True) -> StreamingQuery:
    """Keep the mart of ``wh``'s fact current with the deliveries of ``stream``.

    :func:`read_salary_mart` reads it at any time.  ``group`` and ``checkpoint`` belong
    together: both are new, or both come from an earlier run.  Malformed lines add
    nothing here; :func:`starloom.streaming.start_quarantine` keeps them.
    """
    spark = stream.sparkSession
    if store.latest(group) is None:
        _publish(store, group, None, -1, start=_fact_pay(wh).groupBy("rec_id").agg(
            F.collect_list(F.struct(*_PLACE, "rows")).alias("entries")))
    delivered = delivered_pay(stream).join(store.read(group, "start"), "rec_id", "left").withColumn(
        "start", F.coalesce(F.to_json("entries"), F.lit("[]"))).drop("entries")

    def write(changes: DataFrame, batch: int) -> None:
        if store.latest(group).row_counts["batch"] < batch:
            _publish(store, group, store.read(group, "ledger").unionByName(changes), batch)

    provider = spark.conf.get(_PROVIDER_CONF)
    spark.conf.set(_PROVIDER_CONF, ROCKSDB)  # keyed state of several fields needs it
    try:
        changes = delivered.groupBy("rec_id").transformWithState(
            LatestPay(), "state string, region string, cents bigint, rows bigint", "Update", "None")
        writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
        return writer.trigger(**({"availableNow": True} if once else {"processingTime": "10 seconds"})).start()
    finally:
        spark.conf.set(_PROVIDER_CONF, provider)


def read_salary_mart(store, group: str = "live_salary_mart") -> DataFrame:
    """The mart as the last batch left it, in the columns of ``mart_salary_by_state``."""
    return store.read(group, "mart_salary_by_state")
