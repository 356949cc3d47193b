"""Which columns hold the values of which others."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import trim_spaces


def column_value_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(column_name, other_column, distinct_values, shared_values, contained) of columns that share values.

    All text columns of ``tables`` are compared, each named by its table and a dot.
    One index answers every pair: each distinct value, trimmed and not blank, gets the
    set of columns that hold it, as bits, and values with the same set are counted
    together.  A value that fills a whole column is one row per task from the start.
    """
    names = [f"{table}.{c}" for table, df in tables.items() for c in df.columns]
    cells, at = [], 0
    for df in tables.values():
        pairs = [F.struct(F.lit(at + k).alias("column"), trim_spaces(F.col(c)).alias("value")) for k, c in enumerate(df.columns)]
        cells.append(df.select(F.explode(F.array(*pairs)).alias("cell")).select("cell.*"))
        at += len(df.columns)
    words = range(0, len(names), 63)
    held = reduce(DataFrame.unionByName, cells).filter("value <> ''").groupBy("value").agg(*[
        F.bit_or(F.when((F.col("column") >= w) & (F.col("column") < w + 63),
                        F.expr(f"shiftleft(1L, column - {w})")).otherwise(F.lit(0).cast("bigint"))).alias(f"bits{w}")
        for w in words])
    sets = held.groupBy(*[f"bits{w}" for w in words]).agg(F.count(F.lit(1)).alias("values"))
    members = F.concat(*[
        F.expr(f"transform(filter(sequence(0, {min(62, len(names) - w - 1)}), k -> getbit(bits{w}, k) = 1), k -> k + {w})")
        for w in words])
    sets = sets.select("values", members.alias("members"))
    shared = sets.select("values", "members", F.explode("members").alias("one")).select(
        "values", "one", F.explode("members").alias("other")
    ).groupBy("one", "other").agg(F.sum("values").alias("shared_values"))
    own = shared.filter("one = other").select("one", F.col("shared_values").alias("distinct_values"))
    labels = F.array(*map(F.lit, names))
    return shared.filter("one <> other").join(own, "one").select(
        labels[F.col("one")].alias("column_name"), labels[F.col("other")].alias("other_column"),
        "distinct_values", "shared_values", (F.col("shared_values") == F.col("distinct_values")).alias("contained"))
