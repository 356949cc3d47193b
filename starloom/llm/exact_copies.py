"""Exact copies of texts, found by merging sorted runs of digests in a tree.

Every partition turns its texts into digests and sorts them into a run, in which equal
digests fold into one entry: their number, and the row that would stay.  In each round
the partitions of one group exchange their runs, split by digest, and merge what they
receive; the next round joins several groups into one.  After a logarithmic number of
rounds one group is left, spread over all tasks.  A text that a third of all rows
repeat is one entry per run from the start, so no task ever holds its copies.

An entry is only merged with entries of the same digest, length and second, independent
hash, so a collision of one digest joins nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_maps import named

_PROOF = ["digest", "n_bytes", "check"]


def find_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest",
                      fan: int = 8) -> DataFrame:
    """(``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``) of every row of ``docs``.

    Rows with identical texts form a group of ``group_size`` rows, of which the one with
    the smallest id stays, or the largest (``keep="largest"``); ``keep_id`` is its id.
    A null text counts as empty.  A null id stays only where the whole group has none.
    Of rows that share the id to keep, one is kept.  An empty table gives an empty one.
    ``fan`` groups of partitions merge in each round.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = F.coalesce(named(text), F.lit(""))
    texts = docs.select(
        named(id).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(content, 256)).alias("digest"), F.octet_length(content).alias("n_bytes"),
        F.xxhash64(content).alias("check")).checkpoint()

    # The row number's upper bits are its partition.
    if keep == "smallest":
        stays = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    else:
        stays = F.max(F.struct(F.col("id").isNotNull().alias("named"), "id", "row"))
    merged = F.min("stays") if keep == "smallest" else F.max("stays")
    runs = texts.withColumn("team", F.shiftright("row", 33)).groupBy(
        (F.expr(f"team div {fan}")).alias("team"), *_PROOF).agg(stays.alias("stays"), F.count("*").alias("group_size"))
    teams = -(-texts.rdd.getNumPartitions() // fan)
    while teams > 1:
        runs = runs.groupBy(F.expr(f"team div {fan}").alias("team"), *_PROOF).agg(
            merged.alias("stays"), F.sum("group_size").alias("group_size"))
        teams = -(-teams // fan)

    copied = runs.filter("group_size > 1").select(*_PROOF, "stays", "group_size")
    alone = F.col("group_size").isNull()
    return texts.join(copied, _PROOF, "left").select(
        F.col("id").alias(id), F.when(alone, F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("stays.row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
