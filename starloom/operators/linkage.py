"""Probabilistic record linkage: which register entry a record without a key means.

Two entries are compared field by field: the same, almost the same (up to two edits), or
different.  How much each outcome tells is the ratio of its chance in a true match to its
chance in two random entries.  The latter comes from random pairs; the former is learned
by expectation maximisation, without any known match, from how often each combination of
outcomes occurs.  Only those counts leave the executors.

Candidates agree on one of several disjoint sets of fields, so a record with fewer
misspelt fields than there are sets always meets its entry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME, CLOSE, OTHER, MISSING = 3, 2, 1, 0


def _outcome(field: str):
    a, b = F.col(f"l.{field}"), F.col(f"r.{field}")
    near = (F.levenshtein(a, b, 2) >= 0) & (F.greatest(F.length(a), F.length(b)) > 2)
    return (F.when((a == "") | (b == ""), MISSING).when(a == b, SAME).when(near, CLOSE).otherwise(OTHER)).alias(field)


def _learn(patterns: np.ndarray, counts: np.ndarray, random: np.ndarray, random_counts: np.ndarray,
           pairs: float, rounds: int = 50) -> tuple[np.ndarray, float]:
    """(log likelihood ratio by field and outcome, share of all pairs that match)."""
    n_fields = patterns.shape[1]

    def chances(outcomes, weights):
        table = np.array([[weights[outcomes[:, f] == k].sum() + 0.5 for k in range(4)] for f in range(n_fields)])
        table[:, MISSING] = 0
        table /= table.sum(axis=1, keepdims=True)
        table[:, MISSING] = 1
        return table

    by_chance = chances(random, random_counts)
    match = np.tile([1, 0.05, 0.05, 0.9], (n_fields, 1))
    share, at = 1 / np.sqrt(pairs), np.arange(n_fields)
    for _ in range(rounds):
        odds = np.exp(np.log(match / by_chance)[at, patterns].sum(axis=1)) * share / (1 - share)
        matched = counts * odds / (1 + odds)
        match, share = chances(patterns, matched), max(matched.sum(), 0.5) / (pairs + 1)
    return np.log(match / by_chance), share


def link_records(records: DataFrame, register: DataFrame, record_id: str, register_id: str, fields: Sequence[str],
                 blocks: Sequence[Sequence[str]], least: float = 0.5) -> DataFrame:
    """(``record_id``, ``matched_id``, ``probability``) of every record.

    Both tables hold ``fields`` as normalised text; NULL and '' are missing.  ``blocks`` are
    disjoint sets of fields.  ``matched_id`` is the likeliest ``register_id``, if its
    probability given all candidates is ``least`` or more; otherwise both are NULL.  An
    entry may have several spellings; the one that fits best counts.
    """
    text = [F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields]
    left = records.select(F.col(record_id).alias("left_id"), *text).distinct().checkpoint()
    right = register.select(F.col(register_id).alias("right_id"), *text).distinct().checkpoint()
    n_left, n_right = left.count(), right.count()

    def keyed(df: DataFrame) -> DataFrame:
        keys = [F.when(sum((F.col(f) == "").cast("int") for f in block) < min(2, len(block)),
                       F.xxhash64(F.lit(k), *block)) for k, block in enumerate(blocks)]
        return df.withColumn("key", F.explode(F.array_compact(F.array(*keys))))

    def compared(pairs: DataFrame) -> DataFrame:
        return pairs.select("l.left_id", "r.right_id", *map(_outcome, fields))

    same_block = reduce(lambda a, b: a | b, [
        reduce(lambda a, b: a & b, [F.col(f"l.{f}") == F.col(f"r.{f}") for f in block]) for block in blocks])
    met = compared(keyed(left).alias("l").join(keyed(right).alias("r"), "key").filter(same_block)).distinct().checkpoint()
    spread = F.pmod(F.xxhash64(*fields), F.lit(max(1, n_right)))
    random = compared(left.withColumn("key", spread).alias("l").join(
        right.withColumn("key", F.pmod(F.xxhash64("right_id", *fields), F.lit(max(1, n_right)))).alias("r"), "key"))

    def counted(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = pairs.groupBy(*fields).agg(F.count(F.lit(1)).alias("n")).collect()
        return np.array([r[:-1] for r in rows], int).reshape(-1, len(fields)), np.array([r["n"] for r in rows], float)

    weights, share = _learn(*counted(met), *counted(random), pairs=max(1.0, float(n_left) * n_right))
    weight = sum(F.array(*map(F.lit, map(float, w)))[F.col(f)] for f, w in zip(fields, weights))
    odds = F.exp(weight + F.lit(float(np.log(share / (1 - share)))))
    scored = met.select("left_id", "right_id", odds.alias("odds")).groupBy("left_id", "right_id").agg(F.max("odds").alias("odds"))
    best = scored.groupBy("left_id").agg(F.max(F.struct("odds", "right_id")).alias("best"), F.sum("odds").alias("all"))
    probability = F.col("best.odds") / (1 + F.col("all"))
    best = best.select("left_id", F.col("best.right_id").alias("matched_id"), probability.alias("probability")).filter(
        F.col("probability") >= least)
    return left.select("left_id").distinct().join(best, "left_id", "left").withColumnRenamed("left_id", record_id)
