"""Surrogate keys: gapless, deterministic numbering without a global sort task.

A key is the row's rank in a total order of its natural columns.  Numbering
``1..n`` with one unpartitioned window would move every row into one task, so
the order used is ``(xxhash64(natural columns), natural columns)``: the hash
spreads rows evenly, and its top bits give order-preserving buckets without
sampling.  One small aggregate counts rows per bucket, Spark's driver turns the
counts into offsets (one number per bucket), and a window partitioned by
bucket numbers rows inside each bucket.  Because buckets follow from the row
values alone, every evaluation and every partitioning of the input gives the
same keys, so recomputing a lost partition reproduces them exactly.

Rows that are equal in every ordering column are interchangeable, so which
of them gets which key does not change the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS_CONF = "starloom.keys.buckets"

_BUCKET = "__key_bucket"
_HASH = "__key_hash"
_OFFSET = "__key_offset"


def key_buckets(df: DataFrame) -> int:
    """Number of numbering buckets: a power of two, by default at least 16 for
    each of the session's shuffle partitions, so that a bucket is a small part of a task."""
    spark = df.sparkSession
    configured = spark.conf.get(KEY_BUCKETS_CONF, None)
    wanted = int(configured or 16 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    n = 1
    while n < max(wanted, 1):
        n *= 2
    return n


def _bucket_of(h: Column, buckets: int) -> Column:
    bits = buckets.bit_length() - 1
    if bits == 0:
        return F.lit(0)
    # Top bits of the signed hash, with the sign bit flipped, preserve order.
    return F.shiftrightunsigned(h, 64 - bits).cast("int").bitwiseXOR(F.lit(1 << (bits - 1)))


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    buckets: int | None = None,
    repeated: bool = False,
    chunk_rows: int = 1_000_000,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``key`` (bigint, 1..n, gapless) as the first column of ``df``.

    ``order_by`` names the natural columns that define the rows' identity.
    The counting step runs one small job when this function is called.

    ``repeated`` says that rows may be equal in every ordering column, as in a
    fact.  If a bucket then holds more than ``chunk_rows`` rows, some row may be too
    frequent for a task: copies are reduced to one row with a multiplicity, the distinct
    rows are numbered by their multiplicities, and the copies are regenerated in
    chunks of ``chunk_rows`` spread over tasks.  Smaller buckets are numbered as they
    are, which gives the same keys and moves the rows once instead of three times.

    ``columns`` names what to return, all of ``df`` by default.  Nothing else moves between
    tasks: an ordering column that is not returned counts through the hash alone, and
    rows with the same hash are then ordered by the returned columns.
    """
    n_buckets = buckets or key_buckets(df)
    h = F.xxhash64(*[F.col(c) for c in order_by])
    tagged = df.withColumn(_HASH, h).withColumn(_BUCKET, _bucket_of(F.col(_HASH), n_buckets))
    if columns is None:
        columns, ties = df.columns, order_by
    else:
        tagged, ties = tagged.select(_BUCKET, _HASH, *columns), columns

    counts = dict(
        (r[_BUCKET], r["count"]) for r in tagged.groupBy(_BUCKET).count().collect()
    )
    offsets, running = [], 0
    for b in range(n_buckets):
        offsets.append((b, running))
        running += counts.get(b, 0)
    spark = df.sparkSession
    offset_df = F.broadcast(spark.createDataFrame(offsets, f"{_BUCKET} int, {_OFFSET} long"))
    order = [F.col(_HASH)] + [F.col(c).asc_nulls_first() for c in ties]
    w = Window.partitionBy(_BUCKET).orderBy(*order)

    if repeated and max(counts.values(), default=0) > chunk_rows:
        return _keys_for_copies(tagged, columns, key, order, offset_df, chunk_rows)

    numbered = tagged.join(offset_df, _BUCKET).withColumn(
        key, (F.col(_OFFSET) + F.row_number().over(w)).cast("long")
    )
    return numbered.select(key, *columns)


def _keys_for_copies(tagged, columns, key, order, offset_df, chunk_rows):
    """Number distinct rows by multiplicity, then regenerate copies in chunks."""
    n = "__copies"
    distinct = tagged.groupBy(_BUCKET, _HASH, *columns).agg(F.count(F.lit(1)).alias(n))
    w = (Window.partitionBy(_BUCKET).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = distinct.join(offset_df, _BUCKET).withColumn(
        "__end", F.col(_OFFSET) + F.sum(n).over(w)
    ).withColumn("__start", F.col("__end") - F.col(n) + F.lit(1))
    chunks = ranged.withColumn(
        "__chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), ((F.col(n) - 1) / chunk_rows).cast("long"))),
    )
    spread = chunks.repartition(_HASH, "__chunk")
    first = F.col("__start") + F.col("__chunk") * F.lit(chunk_rows)
    last = F.least(first + F.lit(chunk_rows - 1), F.col("__end"))
    rows = spread.withColumn(key, F.explode(F.sequence(first, last)))
    return rows.select(F.col(key).cast("long").alias(key), *columns)


def extend_surrogate_keys(
    current: DataFrame,
    candidates: DataFrame,
    key: str,
    natural: Sequence[str],
    buckets: int | None = None,
    few: int = 100_000,
) -> DataFrame:
    """Keep the members of ``current`` and give new ones keys above its maximum.

    ``candidates`` holds the dimension's rows (without ``key``) after new data
    arrived.  Members found in ``current`` by their ``natural`` columns take the
    candidates' attributes and keep their key; the
    others are numbered from ``max(key) + 1`` without gaps.  Members that the
    candidates lack stay as they are, so that their key is never given again; up to
    ``few`` of them are looked up by a broadcast.
    """
    max_key = current.agg(F.max(key)).collect()[0][0] or 0
    known = current.select(key, *natural)
    joined = candidates.join(known, list(natural), "left")
    kept = joined.filter(F.col(key).isNotNull())
    fresh = joined.filter(F.col(key).isNull()).drop(key)
    fresh_keyed = assign_surrogate_keys(fresh, key, list(natural), buckets).withColumn(
        key, F.col(key) + F.lit(max_key)
    )
    ordered = [key] + [c for c in candidates.columns if c != key]
    members = kept.select(*ordered).unionByName(fresh_keyed.select(*ordered))
    # Most loads miss no member or a few; then only the natural columns move between tasks.
    absent = current.select(*natural).join(candidates.select(*natural), list(natural), "left_anti").distinct()
    missing = absent.count()
    if missing == 0:
        return members
    gone = absent.select(*[F.col(c).alias(f"__gone_{c}") for c in natural])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__gone_{c}")) for c in natural])
    left = current.join(F.broadcast(gone) if missing <= few else gone, same, "left_semi")
    return members.unionByName(left.select(*ordered))


def append_new_members(
    current: DataFrame,
    candidates: DataFrame,
    key: str,
    natural: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Existing members unchanged, plus candidates not yet present, keyed above the maximum."""
    max_key = current.agg(F.max(key)).collect()[0][0] or 0
    fresh = candidates.join(current.select(*natural), list(natural), "left_anti")
    fresh_keyed = assign_surrogate_keys(fresh, key, list(natural), buckets).withColumn(
        key, F.col(key) + F.lit(max_key)
    )
    return current.unionByName(fresh_keyed.select(*current.columns))
