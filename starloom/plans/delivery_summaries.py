"""Distinct delivered employees in any period, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import normalize_code
from starloom.plans.deliveries import delivered_records

#: 2 ** PRECISION registers a sketch: a standard error of about 0.8%.
PRECISION = 14


def monthly_summaries(files: DataFrame) -> DataFrame:
    """(state, month, sketch): one mergeable sketch of the delivered ids per state and month."""
    records = delivered_records(files).select(
        normalize_code("state").alias("state"), "rec_id", F.trunc(F.col("extracted_at").cast("date"), "month").alias("month"))
    return records.filter("state is not null").groupBy("state", "month").agg(
        F.hll_sketch_agg("rec_id", PRECISION).alias("sketch"))


def write_summaries(store, files: DataFrame, group: str = "delivery_summaries") -> DataFrame:
    """Store the monthly summaries in place of earlier ones; returns them as stored."""
    tx = store.begin(group)
    try:
        written = tx.write("monthly", monthly_summaries(files))
    except BaseException:
        tx.abort()
        raise
    tx.commit()
    return written


def employees_by_period(summaries: DataFrame) -> DataFrame:
    """(state, first_month, last_month, employees) for every period that starts and ends with records.

    Only the summaries are read.  Each first month runs through the later ones once and
    merges one more sketch at a time.
    """
    starts = summaries.select("state", F.col("month").alias("first_month"))
    later = starts.join(summaries, "state").filter("month >= first_month")
    until = Window.partitionBy("state", "first_month").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(until))
    return later.select("state", "first_month", F.col("month").alias("last_month"), merged.alias("employees"))
