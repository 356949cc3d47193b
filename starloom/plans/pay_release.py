"""Salaries published for outside analysis, without anybody to be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators import require_empty
from starloom.operators.anonymity import anonymous_groups

COLUMNS = ["state_from", "state_to", "birth_date_from", "birth_date_to", "hire_date_from", "hire_date_to", "salary"]


def write_pay_release(store, fact: DataFrame, k: int = 10, group: str = "anonymous_pay") -> DataFrame:
    """Publish each fact row's salary with the bounds of its group, in place of the previous release.

    ``fact`` holds emp_id, state, birth_date, hire_date and salary.  The release has no keys,
    ids or names, and its rows are in no order that follows them.  A group of fewer than
    ``k`` employees publishes nothing; neither does a fact with fewer than ``k``.
    """
    states = fact.select("state").distinct().withColumn(  # a few dozen codes
        "place", F.row_number().over(Window.orderBy("state")))
    rows = fact.join(F.broadcast(states), "state").select("emp_id", "place", "birth_date", "hire_date", "salary")
    grouped = anonymous_groups(rows, "emp_id", ["place", "birth_date", "hire_date"], k)
    for side in ("from", "to"):
        names = states.select(F.col("place").alias(f"place_{side}"), F.col("state").alias(f"state_{side}"))
        grouped = grouped.join(F.broadcast(names), f"place_{side}")
    grouped = grouped.select("emp_id", *COLUMNS).checkpoint()
    small = grouped.groupBy(*COLUMNS[:-1]).agg(F.count_distinct("emp_id").alias("employees")).filter(F.col("employees") < k)
    require_empty(small, f"groups of fewer than {k} employees")
    tx = store.begin(group)
    try:
        written = tx.write("pay", grouped.select(*COLUMNS).repartition(*COLUMNS[:-1]).sortWithinPartitions(*COLUMNS))
    except BaseException:
        tx.abort()
        raise
    tx.commit()
    return written
