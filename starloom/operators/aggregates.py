"""Grouped statistics, labelled counts and sorted reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import rounded_mean


def group_salary_stats(
    df: DataFrame, keys: Sequence[str], measure: str, count_name: str = "headcount"
) -> DataFrame:
    """Row count, rounded exact mean, minimum, maximum and sum of a decimal measure."""
    m = F.col(measure)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        rounded_mean(m).alias("avg_salary"),
        F.min(m).alias("min_salary"),
        F.max(m).alias("max_salary"),
        F.sum(m).cast("decimal(22,2)").alias("total_payroll"),
    )


def group_count_mean(
    df: DataFrame, keys: Sequence[str], measure: str, count_name: str
) -> DataFrame:
    """Row count and rounded exact mean of a measure per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        rounded_mean(F.col(measure)).alias("avg_salary"),
    )


def labelled_counts(frames: Mapping[str, DataFrame], label: str, count: str) -> DataFrame:
    """One row per frame: its label and row count (0 for an empty frame).

    Each count is an ungrouped aggregate, so an empty frame still gives a row.
    """
    parts = [
        f.agg(F.count(F.lit(1)).cast("long").alias(count)).select(
            F.lit(name).alias(label), F.col(count)
        )
        for name, f in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order (planned as a bounded top-k)."""
    return df.orderBy(*order).limit(k)
