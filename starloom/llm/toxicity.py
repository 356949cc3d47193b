"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

The chance that a text's grade reaches ``k`` is the logistic function of its
score less the ``k``-th threshold.  All thresholds share the weights of the score,
so a few severe examples also profit from the many mild ones.  Features
are the words of a text and their first characters, which stand for a word's stem.
The result is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import text_arrays as A
from starloom.llm.arrow_maps import add_columns, named

STEM = 4

_LETTER, _SMALL = np.zeros(256, bool), np.arange(256, dtype=np.uint8)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_SMALL[ord("A"):ord("Z") + 1] += 32


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text index) for each distinct word and stem of each text, regardless of case."""
    data = _SMALL[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    data[accented] += 0x20
    starts, ends, owner = A.words(data, offsets, _LETTER)
    first = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    stems = first[np.minimum(np.searchsorted(first, starts) + STEM, len(first) - 1)]
    long = stems < ends
    keys = np.concatenate([A.fingerprints(data, starts, ends),
                           ~A.fingerprints(data, starts[long], stems[long])])
    owner = np.concatenate([owner, owner[long]])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[fresh], owner[fresh]


@dataclass
class GradeModel:
    """Feature weights in the order of their keys, and one threshold per grade above 0."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Expected grade of ``n`` texts from their features."""
        score = np.zeros(n)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys
            score = np.bincount(owner[hit], self.weights[at[hit]], minlength=n)
        return (1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))).sum(axis=1)


def choose_features(keys: np.ndarray, owner: np.ndarray, grades: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` features that texts above grade 0 hold clearly more often than others, sorted."""
    names, column = np.unique(keys, return_inverse=True)
    high = (grades > 0)[owner]
    n_high, n_low = max((grades > 0).sum(), 1), max((grades == 0).sum(), 1)
    above = np.bincount(column[high], minlength=len(names)) / n_high
    below = np.bincount(column[~high], minlength=len(names)) / n_low
    share = (above * n_high + below * n_low) / (n_high + n_low)
    z = (above - below) / np.sqrt(share * (1 - share) * (1 / n_high + 1 / n_low) + 1e-12)
    clear = (z > 4) & (above > 4 * below)
    return np.sort(names[clear][np.argsort(-z[clear], kind="stable")[:most]])


def fit_grades(keys: np.ndarray, owner: np.ndarray, grades: np.ndarray, most: int = 1000, steps: int = 400,
               ridge: float = 1e-4, counts: np.ndarray | None = None) -> GradeModel:
    """Fit weights and thresholds by the cumulative logistic loss (gradient steps with momentum and scaling).

    ``counts`` says how many texts each one stands for; by default, one.
    """
    top = int(grades.max(initial=0))
    if top == 0 or (grades > 0).all():
        return GradeModel(np.zeros(0, np.uint64), np.zeros(0), np.full(max(top, 1), 30.0 if top == 0 else -30.0))
    chosen = choose_features(keys, owner, grades, most)
    reached = grades[:, None] >= np.arange(1, top + 1)
    part = np.ones(len(grades)) if counts is None else counts
    part = (part / part.sum())[:, None]
    rate = (reached * part).sum(axis=0).clip(1e-6, 1 - 1e-6)
    if not len(chosen):
        return GradeModel(chosen, np.zeros(0), -np.log(rate / (1 - rate)))
    at = np.minimum(np.searchsorted(chosen, keys), len(chosen) - 1)
    hit = chosen[at] == keys
    holds = np.zeros((len(grades), len(chosen)), np.float32)
    holds[owner[hit], at[hit]] = 1
    state = np.concatenate([np.zeros(len(chosen)), -np.log(rate / (1 - rate))])
    speed, scale = np.zeros((2, len(state)))
    for step in range(1, steps + 1):
        weights, thresholds = state[:len(chosen)], state[len(chosen):]
        chance = 1 / (1 + np.exp(np.clip(thresholds - (holds @ weights.astype(np.float32))[:, None], -30, 30)))
        error = (chance - reached) * part
        slope = np.concatenate([holds.T @ error.sum(axis=1).astype(np.float32) + ridge * weights, -error.sum(axis=0)])
        speed, scale = 0.9 * speed + 0.1 * slope, 0.999 * scale + 0.001 * slope ** 2
        state = state - 0.05 * speed / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.999 ** step)) + 1e-8)
    return GradeModel(chosen, state[:len(chosen)], np.sort(state[len(chosen):]))


def grades_from_flags(keys: np.ndarray, owner: np.ndarray, toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grades for texts that are only flagged: toxic ones are ranked by how many telling features they hold."""
    telling = choose_features(keys, owner, toxic.astype(int), 1000)
    found = np.bincount(owner[np.isin(keys, telling)], minlength=len(toxic))
    limits = np.quantile(found[toxic], np.arange(1, grades) / grades) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(limits, found), 0)


def _telling_features(taught: DataFrame, most: int) -> list[int]:
    """The features that ``choose_features`` would take from ``taught``, counted where the texts are."""
    high = F.col("grade") > 0
    n_high, n_low = (max(n, 1) for n in taught.agg(F.count_if(high), F.count_if(~high)).first())
    counts = taught.select(high.alias("high"), F.explode("features").alias("key")).groupBy("key").agg(
        (F.count_if("high") / n_high).alias("above"), (F.count_if(~F.col("high")) / n_low).alias("below"))
    share = (F.col("above") * n_high + F.col("below") * n_low) / (n_high + n_low)
    z = (F.col("above") - F.col("below")) / F.sqrt(share * (1 - share) * (1 / n_high + 1 / n_low) + 1e-12)
    clear = counts.withColumn("z", z).filter((F.col("z") > 4) & (F.col("above") > 4 * F.col("below")))
    return [row["key"] for row in clear.orderBy(F.desc("z"), "key").limit(most).select("key").collect()]


def grade_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                   sample: int = 4000) -> DataFrame:
    """(``id``, ``severity``, ``toxic``) of every row of ``docs``.

    ``severity`` is the expected grade, from 0 (harmless); ``toxic`` says whether it
    reaches a half.  ``label`` holds grades, or just 0 and 1: then the toxic
    texts are graded by ``grades_from_flags``.  The model learns from at most
    ``sample`` labelled texts with grade 0 and as many above (chosen by a hash of their id),
    weighted so that both kinds keep their shares among all labels.  Null labels
    teach nothing; null and empty texts have no features; repeated rows are graded
    alike; an empty table gives an empty one.
    """
    rows = docs.select(named(id).alias("id"), named(text).alias("text"))
    known = labels.select(named(id).alias("id"), named(label).cast("int").alias("grade")).dropna()
    order = [F.xxhash64("id"), "id"]
    chosen = known.filter("grade = 0").orderBy(*order).limit(sample).union(
        known.filter("grade > 0").orderBy(*order).limit(sample))

    totals = {row["high"]: row["count"] for row in known.groupBy((F.col("grade") > 0).alias("high")).count().collect()}
    low, high = (max(totals.get(kind, 0) / sample, 1.0) for kind in (False, True))

    def features(column: pa.Array) -> list[pa.Array]:
        data, offsets = A.text_bytes(column)
        keys, owner = word_features(data, offsets)
        edges = np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(edges), pa.array(keys.view(np.int64)))]

    # ``chosen`` has at most two samples' rows, so it can go to every task.
    taught = add_columns(rows.join(F.broadcast(chosen), "id"), ["text"], features, "features array<bigint>",
                         drop=("text",)).checkpoint()
    telling = np.sort(_telling_features(taught, 1000))

    def keep_telling(column: pa.Array) -> list[pa.Array]:
        lengths = np.diff(column.offsets.to_numpy())
        kept = np.isin(column.flatten().to_numpy(), telling)
        edges = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(lengths)])]
        return [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), column.flatten().filter(pa.array(kept)))]

    taught = add_columns(taught, ["features"], keep_telling, "features array<bigint>").toPandas()
    # Pandas gives empty lists another type, in which keys would lose digits.
    keys = np.concatenate([np.zeros(0, np.int64), *(np.asarray(x, np.int64) for x in taught["features"])]).view(np.uint64)
    owner = np.repeat(np.arange(len(taught)), [len(x) for x in taught["features"]])
    grades = taught["grade"].to_numpy(int)
    if grades.max(initial=0) == 1:
        grades = grades_from_flags(keys, owner, grades > 0)
    model = fit_grades(keys, owner, grades, counts=np.where(grades > 0, high, low))

    def grade(column: pa.Array) -> list[pa.Array]:
        data, offsets = A.text_bytes(column)
        severity = [model.expected(*word_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]), b - a)
                    for a, b in A.spans_of_texts(offsets)]
        severity = np.concatenate(severity)
        return [pa.array(severity), pa.array(severity >= 0.5)]

    return add_columns(rows, ["text"], grade, "severity double, toxic boolean", drop=("text",)).withColumnRenamed("id", id)
