"""Groups of rows in which nobody can be singled out.

Rows are divided by repeated cuts: a cut parts a group at some value of one column, and is
allowed if both sides hold at least ``k`` different people.  Cutting ends where no cut is
allowed, so groups are as small as they can be.  An allowed cut exists exactly if the
k-th smallest of the people's smallest values lies below the k-th largest of their largest.

Large groups are cut by Spark, all of them at once in each round.  Once a group fits a
task, the task divides it to the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _allowed(values: np.ndarray, people: np.ndarray, k: int) -> tuple[int, int]:
    """Cuts ``value <= v`` with low <= v < high leave ``k`` people on both sides."""
    order = np.lexsort((values, people))
    edge = np.flatnonzero(np.diff(people[order], prepend=-1, append=-1))
    lowest, highest = values[order][edge[:-1]], values[order][edge[1:] - 1]
    if len(lowest) < k:
        return 0, 0
    return int(np.partition(lowest, k - 1)[k - 1]), int(np.partition(highest, -k)[-k])


def divide(columns: np.ndarray, people: np.ndarray, k: int) -> np.ndarray:
    """Group number of each row; ``columns`` has one row per column to cut, ``people`` numbers from 0."""
    groups, open_, number = np.zeros(len(people), np.int64), [np.arange(len(people))], 0
    while open_:
        rows = open_.pop()
        cuts = []
        for values in columns[:, rows]:
            low, high = _allowed(values, people[rows], k)
            if low < high:
                cut = min(max(low, int(np.median(values))), high - 1)
                cuts.append((abs(2 * (values <= cut).sum() - len(rows)), len(cuts), values <= cut))
        if cuts:
            left = min(cuts, key=lambda c: c[:2])[2]
            open_ += [rows[left], rows[~left]]
        else:
            groups[rows] = number
            number += 1
    return groups


def _cut_large(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The cut of each group of ``rows``: (group, column, cut); groups without an allowed one are left out."""
    long = rows.select("group", "person", F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)])).alias("x"))
    people = long.groupBy("group", "person", "x.column").agg(F.min("x.value").alias("lowest"), F.max("x.value").alias("highest"))
    bounds = []
    for value, order, name in (("lowest", F.asc("lowest"), "low"), ("highest", F.desc("highest"), "high")):
        rank = F.row_number().over(Window.partitionBy("group", "column").orderBy(order))
        bounds.append(people.select("group", "column", value, rank.alias("rank")).filter(F.col("rank") <= k).filter(
            F.col("rank") == k).select("group", "column", F.col(value).alias(name)))
    middle = long.groupBy("group", "x.column").agg(F.percentile_approx("x.value", 0.5, 1000).alias("middle"))
    cuts = reduce(lambda a, b: a.join(b, ["group", "column"]), [*bounds, middle]).filter("low < high").withColumn(
        "cut", F.greatest("low", F.least("middle", F.col("high") - 1)))
    widest = F.max(F.struct((F.col("high") - F.col("low")).alias("width"), "column", "cut"))
    return cuts.groupBy("group").agg(widest.alias("best")).select("group", "best.column", "best.cut")


def anonymous_groups(df: DataFrame, person: str, columns: Sequence[str], k: int = 10, fits: int = 500_000) -> DataFrame:
    """``df`` with the smallest and largest value of each of ``columns`` in its row's group.

    ``columns`` hold dates or whole numbers without NULLs.  New columns are called
    ``<column>_from`` and ``<column>_to``.  Every group covers at least ``k`` different
    values of ``person``, and no single cut could part it into two that do.  Fewer than ``k``
    people in all give no rows.  ``fits`` is how many rows one task divides.
    """
    names = [f"c{i}" for i in range(len(columns))]
    whole = [F.unix_date(c) if t == "date" else F.col(c).cast("bigint") for c in columns for n, t in df.dtypes if n == c]
    rows = df.select(F.lit(0).cast("bigint").alias("group"), F.xxhash64(person).alias("person"),
                     *[w.cast("bigint").alias(n) for w, n in zip(whole, names)], F.struct(*df.columns).alias("row")).checkpoint()
    if rows.select("person").distinct().limit(k).count() < k:
        return df.limit(0).select("*", *[F.col(c).alias(f"{c}_{side}") for c in columns for side in ("from", "to")])
    done, sizes = [], rows.groupBy("group").count()
    while not (large := sizes.filter(F.col("count") > fits)).isEmpty():
        # Few groups are large; sent to every task, they leave a group's rows spread as they are.
        large = F.broadcast(large.select("group").checkpoint())
        cuts = F.broadcast(_cut_large(rows.join(large, "group", "left_semi"), names, k).checkpoint())
        done.append(rows.join(large, "group", "left_semi").join(cuts, "group", "left_anti"))
        value = F.array(*names)[F.col("column")]
        side = F.when(F.col("cut").isNull(), F.col("group")).otherwise(F.xxhash64("group", value <= F.col("cut")))
        rows = rows.join(F.broadcast(large.join(cuts, "group", "left_anti")), "group", "left_anti").join(
            cuts, "group", "left").withColumn("group", side).drop("column", "cut").checkpoint()
        sizes = rows.groupBy("group").count()

    def finish(table: pa.Table) -> pa.Table:
        people = np.unique(table.column("person").to_numpy(), return_inverse=True)[1]
        own = divide(np.stack([table.column(n).to_numpy() for n in names]), people, k)
        return table.append_column("part", pa.array(own))

    schema = T.StructType([*rows.schema, T.StructField("part", T.LongType())])
    divided = rows.groupBy("group").applyInArrow(finish, schema)
    for part in done:
        divided = divided.unionByName(part.withColumn("part", F.lit(0).cast("bigint")))
    divided = divided.checkpoint()
    bounds = divided.groupBy("group", "part").agg(*[
        f(F.col(f"row.{c}")).alias(f"{c}_{side}") for c in columns for f, side in ((F.min, "from"), (F.max, "to"))])
    return divided.join(bounds, ["group", "part"]).select(
        "row.*", *[f"{c}_{side}" for c in columns for side in ("from", "to")])
