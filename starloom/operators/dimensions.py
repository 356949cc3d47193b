"""Dimension building blocks: seeds, distinct members, minimum survivors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def seed_dimension(
    spark: SparkSession, key: str, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """A lookup table from literal rows, keyed ``1..n`` in list order.

    ``schema`` is a DDL string for the non-key columns.
    """
    keyed = [(i + 1, *row) for i, row in enumerate(rows)]
    # A literal list has a fixed size, so one partition always suffices.
    return spark.createDataFrame(keyed, f"{key} bigint, {schema}").coalesce(1)


def distinct_members(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Distinct values of cleaned expressions, one row per member."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()]).distinct()


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Set union of frames with the same columns (``UNION``)."""
    first, *rest = frames
    out = first
    for f in rest:
        out = out.unionByName(f)
    return out.distinct()


def min_survivor(
    df: DataFrame, key: Column, key_name: str, attributes: Mapping[str, Column]
) -> DataFrame:
    """One row per key, each attribute the minimum of its values, independently.

    NULLs are ignored and an all-NULL attribute stays NULL.  Strings compare
    by code point; numbers numerically.  A key's row may therefore combine
    values from different source rows.  Partial aggregation runs before the
    shuffle, so a hot key is reduced to one row per task first.
    """
    return df.groupBy(key.alias(key_name)).agg(
        *[F.min(expr).alias(name) for name, expr in attributes.items()]
    )
