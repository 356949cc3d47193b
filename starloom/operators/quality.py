"""Data-quality checks that return their violations as DataFrames.

Parquet tables enforce no keys or constraints, so each declared rule of the
warehouse becomes a job: an empty result means the rule holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityError(RuntimeError):
    """Raised when a check that gates a load finds violations."""


def row_digest(columns: Sequence[str] = ("*",)) -> Column:
    """SHA-256 of a row's ``columns``, NULL equalling NULL only."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames of the same columns hold equal rows equally often, NULL equalling NULL.

    Every row counts as four 32-bit numbers drawn from its content.  Their sums do not
    depend on the rows' order, so no row is moved between tasks.
    """
    text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    drawn = [F.xxhash64(F.lit(seed), "text") for seed in (1, 2)]
    halves = [half for h in drawn for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]

    def content(df: DataFrame):
        return df.select(text.alias("text")).agg(F.count(F.lit(1)), *[F.sum(half) for half in halves]).first()

    return content(a) == content(b)


def key_numbers(df: DataFrame, key: str) -> DataFrame:
    """One row: row_count, min_key, max_key and distinct_keys of an integer surrogate key.

    Surrogate keys lie close together.  Each task marks those it sees in bitmaps of 32,768
    neighbouring numbers, so the keys themselves stay where they are.
    """
    marked = df.groupBy(F.bitmap_bucket_number(key).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("seen"))
    return marked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.min("low").cast("long").alias("min_key"),
        F.max("high").cast("long").alias("max_key"),
        F.coalesce(F.sum(F.when(F.col("block").isNotNull(), F.col("seen"))), F.lit(0)).alias("distinct_keys"))


def repeated_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once: table_name, key_value ('|'-joined), occurrences."""
    joined = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
    return (
        df.groupBy(*[F.col(c) for c in key])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), joined.alias("key_value"), "occurrences")
    )


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL count of each listed column: table_name, column_name, null_count."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                    for c in columns
                ]
            )
        ).alias("s")
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.col("s.column_name"),
        F.col("s.null_count").cast("long").alias("null_count"),
    )


def orphan_keys(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, reference: str
) -> DataFrame:
    """Non-NULL child key values with no parent row: reference, key_value, rows."""
    return (
        child.filter(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(parent.select(F.col(pk).alias("key_value")), "key_value", "left_anti")
        .select(
            F.lit(reference).alias("reference"),
            F.col("key_value").cast("long"),
            "rows",
        )
    )


def failing_values(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Values that break their column's type rule: column_name, value, rows.

    ``rules`` maps a column to a boolean expression that is true when the
    row's value is acceptable; NULL values are never reported.  The columns
    are scanned once and unpivoted, so the check is one aggregation.
    """
    items = [
        F.when(F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, ok in rules.items()
    ]
    bad = df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("b"))
    return (
        bad.groupBy(F.col("b.column_name").alias("column_name"), F.col("b.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def require_empty(violations: DataFrame, what: str, sample: int = 20) -> None:
    """Raise ``QualityError`` when ``violations`` has rows, naming a few of them."""
    found = violations.limit(sample).collect()
    if found:
        shown = "; ".join(str(r.asDict()) for r in found)
        raise QualityError(f"{what}: {shown}")
