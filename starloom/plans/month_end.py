"""Month-end payroll: as first reported, and as restated once late files have arrived.

A month's load merges delivered records into the staged extract.  Building one
fact per month would repeat almost all rows, so each version of an employee
becomes one row with the months in which it counts.  Its headcount and salary
are added where it starts and taken off where it ends, and running sums per
state give every month's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import parse_int_id
from starloom.functions.numbers import to_measure
from starloom.plans.deliveries import parse_deliveries, staged_lines
from starloom.plans.incremental import extend_dimensions, split_fitting
from starloom.plans.warehouse import Warehouse, clean_extract, resolve_rows
from starloom.sources.staging import LOADED_COLUMNS

LOADS = ["reported", "restated"]


def _month(time: Column) -> Column:
    return F.trunc(time, "month")


def delivered_versions(files: DataFrame) -> DataFrame:
    """Each delivered employee's latest record per load: from month ``since``, before ``until``.

    The restated load knows a record from the month of its extract; the
    reported load not before the month in which its file first arrived.
    """
    lines = files.groupBy("file_name", "extracted_at", "line_no", "line").agg(
        F.min("received_at").alias("received_at"))
    records = staged_lines(parse_deliveries(lines), keep=("extracted_at", "received_at")).withColumn(
        "rec_id", parse_int_id("emp_id")).filter("rec_id is not null")
    extracted = _month(F.col("extracted_at"))
    known = F.explode(F.create_map(
        F.lit("restated"), extracted,
        F.lit("reported"), F.greatest(extracted, _month(F.col("received_at")))))
    monthly = records.select("*", known.alias("load", "since")).groupBy("load", "rec_id", "since").agg(
        F.max(F.struct("extracted_at", "line_no", "file_name", *LOADED_COLUMNS)).alias("r"))
    months = Window.partitionBy("load", "rec_id").orderBy("since")
    return monthly.select(
        "load", "rec_id", "since", F.lead("since").over(months).alias("until"),
        F.max("r").over(months).alias("r"),
    ).select("load", "rec_id", "since", "until", *[F.col(f"r.{c}").alias(c) for c in LOADED_COLUMNS])


def staged_versions(staging: DataFrame, delivered: DataFrame) -> DataFrame:
    """Staged rows per load, each counting until its employee's first delivered record."""
    first = delivered.groupBy("rec_id", "load").agg(F.min("since").alias("until")).groupBy("rec_id").agg(
        F.map_from_entries(F.collect_list(F.struct("load", "until"))).alias("until"))
    rows = staging.select(parse_int_id("emp_id").alias("rec_id"), *LOADED_COLUMNS).join(first, "rec_id", "left")
    return rows.withColumn("load", F.explode(F.array(*map(F.lit, LOADS)))).withColumn(
        "until", F.col("until")[F.col("load")]).withColumn("since", F.lit(None).cast("date"))


def payroll_month_end(wh: Warehouse, staging: DataFrame, files: DataFrame) -> DataFrame:
    """Headcount and payroll per month and state, reported and restated."""
    delivered = delivered_versions(files)
    versions = delivered.unionByName(staged_versions(staging, delivered))
    clean = clean_extract(split_fitting(versions)[0], keep=("load", "since", "until")).checkpoint()
    loaded = resolve_rows(clean, extend_dimensions(wh, clean)).filter("reason is null").select(
        "load", "since", "until", F.col("c_state").alias("state"), to_measure("c_salary", 12, 2).alias("salary"))

    def change(month, sign):
        return F.struct(F.col(month).alias("month"), F.lit(sign).alias("sign"))

    changes = loaded.select("*", F.inline(F.array(change("since", 1), change("until", -1)))).filter(
        "sign = 1 or month is not null")
    figures = {}
    for load in LOADS:
        here = F.col("load") == load
        figures[f"{load}_headcount"] = F.coalesce(F.sum(F.when(here, F.col("sign"))), F.lit(0))
        figures[f"{load}_payroll"] = F.coalesce(
            F.sum(F.when(here, F.col("sign") * F.col("salary"))), F.lit(0)).cast("decimal(22,2)")
    by_month = changes.groupBy("state", "month").agg(*[f.alias(n) for n, f in figures.items()])

    # A state has one row per month at most, so its running sums are short.
    so_far = Window.partitionBy("state").orderBy(F.col("month").asc_nulls_first())
    running = by_month.select(
        "state", "month", F.lead("month").over(so_far).alias("next"),
        *[F.sum(n).over(so_far).cast("decimal(22,2)" if n.endswith("payroll") else "bigint").alias(n)
          for n in figures])
    closed = files.agg(F.collect_set(_month(F.col("extracted_at"))).alias("months"))
    held = running.withColumn("closed", closed.scalar()).withColumn("closed", F.explode("closed")).filter(
        (F.col("month").isNull() | (F.col("closed") >= F.col("month")))
        & (F.col("next").isNull() | (F.col("closed") < F.col("next"))))
    return held.filter("reported_headcount > 0 or restated_headcount > 0").select(
        F.col("closed").alias("month"), "state", *figures)
