"""Neighbouring rows in a per-key order, without gathering a key in one task.

A window partitioned by the key alone puts every row of a hot key into one
task.  Here rows are windowed within ``(key, chunk)``, where ``chunk`` is a
column that is constant over contiguous runs of the order (for instance the
extract timestamp when ordering by extract time, then line).  The rows at
chunk edges take their neighbour from a one-row-per-chunk summary, windowed
by key; the summary has one row per chunk, so even a hot key stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_values(
    df: DataFrame,
    key: str,
    chunk: str,
    order: Sequence[str],
    values: Sequence[str],
    direction: str = "previous",
) -> DataFrame:
    """Add ``<direction>_<v>`` for each value column and ``is_<edge>`` flags.

    ``direction`` is ``previous`` or ``next``.  ``is_first`` (or ``is_last``)
    marks the key's first (or last) row, which has no neighbour.  ``order``
    must start with ``chunk`` so that each chunk is one contiguous run.
    """
    if order[0] != chunk:
        raise ValueError("order must start with the chunk column")
    prev = direction == "previous"
    within = Window.partitionBy(key, chunk).orderBy(*order)
    shift = F.lag if prev else F.lead
    edge = (F.row_number().over(within) == 1) if prev else (
        F.row_number().over(Window.partitionBy(key, chunk).orderBy(*[F.col(c).desc() for c in order])) == 1
    )
    tagged = df.withColumn("__edge", edge)
    for v in values:
        tagged = tagged.withColumn(f"__in_{v}", shift(v).over(within))

    rec = F.struct(*[F.col(c) for c in order[1:]], *[F.col(v) for v in values])
    summary = df.groupBy(key, chunk).agg((F.max(rec) if prev else F.min(rec)).alias("__rec"))
    across = Window.partitionBy(key).orderBy(chunk)
    summary = summary.select(
        key, chunk, shift("__rec").over(across).alias("__nb")
    )
    joined = tagged.join(summary, [key, chunk], "left")
    out = joined
    for v in values:
        out = out.withColumn(
            f"{direction}_{v}",
            F.when(F.col("__edge"), F.col(f"__nb.{v}")).otherwise(F.col(f"__in_{v}")),
        )
    flag = "is_first" if prev else "is_last"
    out = out.withColumn(flag, F.col("__edge") & F.col("__nb").isNull())
    return out.drop("__edge", "__nb", *[f"__in_{v}" for v in values])
