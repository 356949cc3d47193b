"""Salary cost per month from the pay that was valid on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS_A_YEAR = 365


def salary_cost_by_month(versions: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Employees, valid days and salary cost per month and state.

    ``versions`` holds emp_id, valid_from, valid_to (the day after the last valid one,
    NULL for none), salary (yearly) and state.  Every version meets the months that it is
    valid in by their numbers, not by comparing it with a calendar, so each is one row
    per month it lasts.  Months run from ``first_month`` to ``last_month``, both first
    days.  A NULL salary costs nothing, but its days count.
    """
    month_end, until = F.last_day("month"), F.last_day(F.lit(last_month))
    start = F.greatest("valid_from", F.lit(first_month))
    end = F.least(F.coalesce(F.date_sub("valid_to", 1), until), until)
    valid = versions.select("emp_id", F.nullif("state", F.lit("")).alias("state"), "salary",
                            start.alias("start"), end.alias("end")).filter("start <= end")
    monthly = valid.withColumn(
        "month", F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH"))))
    days = F.date_diff(F.least("end", month_end), F.greatest("start", "month")) + 1
    spent = monthly.withColumn("days", days).groupBy("month", "state", "emp_id").agg(
        F.sum("days").alias("days"), F.sum(F.coalesce("salary", F.lit(0)) * F.col("days")).alias("paid"))
    # 365 is odd, so no sum lies halfway between two cents, and six places are enough to round once.
    cost = F.sum("paid").cast("decimal(30,2)") / F.lit(DAYS_A_YEAR).cast("decimal(3,0)")
    return spent.groupBy("month", "state").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("days").alias("employee_days"),
        F.round(cost, 2).cast("decimal(24,2)").alias("salary_cost"))
