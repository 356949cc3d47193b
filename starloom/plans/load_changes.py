"""What a load changed in the fact, employee by employee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fact_changes(before: DataFrame, after: DataFrame, id: str = "emp_id", amount: str = "salary") -> DataFrame:
    """One row per id whose rows differ between two versions of a fact in natural values.

    Rows are equal if all columns are, NULL equalling NULL, and how often a row occurs
    counts; neither version may hold keys that a load assigns anew.  Both versions are
    reduced to distinct rows with a signed count before anything is compared, so a row
    repeated very often stays one row.  ``changed_columns`` names what differs where an
    id has exactly one row in each version.
    """
    columns = [c for c in before.columns if c != id]
    both = before.select(id, *columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(id, *columns, F.lit(0).alias("old"), F.lit(1).alias("new")))
    distinct = both.groupBy(id, *columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def paid(times: str):
        return F.coalesce(F.sum(F.col(amount) * F.col(times)), F.lit(0)).cast("decimal(22,2)")

    def only(more: str, fewer: str):
        return F.max(F.when(F.col(more) > F.col(fewer), F.struct(*columns)))

    changed = F.concat_ws(",", *[
        F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"is.{c}")), F.lit(c)) for c in columns])
    return distinct.groupBy(id).agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("rows_added"),
        paid("old").alias("payroll_before"), paid("new").alias("payroll_after"),
        only("old", "new").alias("was"), only("new", "old").alias("is"),
    ).filter("rows_removed > 0 or rows_added > 0").select(
        id, "rows_before", "rows_after", "rows_removed", "rows_added", "payroll_before", "payroll_after",
        F.when((F.col("rows_before") == 1) & (F.col("rows_after") == 1), changed).alias("changed_columns"))
