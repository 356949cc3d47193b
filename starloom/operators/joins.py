"""Dimension lookups: equi-joins on cleaned keys, band (range) joins,
role-playing joins and snowflake walks.

Only band tables, which are fixed lists of a few rows, are always broadcast.
How a dimension meets the fact is left to the planner: it broadcasts by file
size or, through adaptive execution, by measured size, and otherwise keeps a
shuffle join whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, Column],
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Swap natural values for ``dim``'s surrogate ``key``.

    ``on`` maps each natural column of ``dim`` to the (cleaned) expression of
    ``df`` it must equal.  With ``how='left'`` unmatched rows keep a NULL key.
    """
    right = dim.select(key, *[F.col(c).alias(f"__lk_{c}") for c in on])
    cond = None
    for c, expr in on.items():
        term = expr == F.col(f"__lk_{c}")
        cond = term if cond is None else cond & term
    joined = df.join(right, cond, how)
    return joined.drop(*[f"__lk_{c}" for c in on])


def without_ids(df: DataFrame, id: Column, ids: DataFrame, most_blocks: int = 4096) -> DataFrame:
    """Rows of ``df`` whose integer ``id`` is not in the only column of ``ids``.  Rows without an id stay.

    The ids are packed into bitmaps, 4 KB for a block of 32,768 neighbouring numbers.
    Every task gets all bitmaps, so the rows of ``df`` stay where they are.  Ids scattered
    over more than ``most_blocks`` blocks are joined as usual instead.
    """
    column = ids.columns[0]
    ids = ids.distinct().checkpoint()
    block = F.bitmap_bucket_number(column).alias("__block")
    if ids.select(block).distinct().count() > most_blocks:
        return df.join(ids.withColumnRenamed(column, "__id"), id == F.col("__id"), "left_anti")
    bitmaps = ids.groupBy(block).agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("__bits"))
    bit = F.bitmap_bit_position(id)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(id) == F.col("__block"), "left")
    return found.filter(F.coalesce(F.getbit(byte, (bit % 8).cast("int")), F.lit(0)) == 0).select(*df.columns)


def band_join(
    df: DataFrame,
    bands: DataFrame,
    value: Column,
    lower: str,
    upper: str,
    key: str,
    how: str = "left",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Attach the ``key`` (and ``extra`` columns) of the band whose inclusive
    bounds hold ``value``.

    The value is compared unrounded, so a value strictly between two bands
    (25.5 between 0-25 and 26-35) matches none.  Bands must not overlap.
    Planned as a broadcast nested-loop join over the few band rows.
    """
    right = bands.select(
        F.col(key), *extra, F.col(lower).alias("__band_lo"), F.col(upper).alias("__band_hi")
    )
    cond = (value >= F.col("__band_lo").cast("decimal(38,18)")) & (
        value <= F.col("__band_hi").cast("decimal(38,18)")
    )
    joined = df.join(F.broadcast(right), cond, how)
    return joined.drop("__band_lo", "__band_hi")


def role_playing_join(
    df: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a role prefix (``hire``) to the foreign-key column of
    ``df`` (``hire_date_key``); the chosen ``columns`` of the dimension are
    added as ``<role>_<column>``.
    """
    out = df
    for role, fk in roles.items():
        side = dim.select(
            F.col(dim_key).alias(f"__rp_{role}"),
            *[F.col(c).alias(f"{role}_{c}") for c in columns],
        )
        out = out.join(side, F.col(fk) == F.col(f"__rp_{role}"), "inner")
        out = out.drop(f"__rp_{role}")
    return out


def snowflake_join(
    df: DataFrame,
    chain: Sequence[tuple[DataFrame, str]],
) -> DataFrame:
    """Walk a chain of dimensions, each joined on its key column.

    ``chain`` holds ``(dimension, key column)`` in walking order,
    for instance location -> state -> country.
    """
    out = df
    for dim, key in chain:
        out = out.join(dim, key, "inner")
    return out
