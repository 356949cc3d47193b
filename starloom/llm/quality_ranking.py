"""Quality scores learned from pairwise preferences (Bradley and Terry's model).

The chance that one text is preferred to another is the logistic function of the
difference of their scores, and a score is linear in a text's statistics.  The
weights are fitted by logistic loss on the differences of preferred pairs: a
text labelled good against one labelled bad.  The cut between the two is a
quantile of the labelled scores: the share of bad labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_maps import named
from starloom.llm.quality_rules import FEATURES
from starloom.llm.text_statistics import with_statistics
from starloom.operators import assign_surrogate_keys

#: Score at the cut: texts from it upwards are predicted good.
CUT = 0.7

#: Penalty on squared weights, per pair.
RIDGE = 2e-5

#: How many texts of the rarer label each text of the other label is compared with.
MEETINGS = 4


def slopes(gaps: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log-likelihood that every row of ``gaps`` speaks for the preferred text."""
    wins = 1 / (1 + np.exp(-np.clip(gaps @ weights, -30, 30)))
    return gaps.T @ (1 - wins), (gaps * (wins * (1 - wins))[:, None]).T @ gaps


def climb(slopes_at: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, ridge: float,
          steps: int = 25) -> np.ndarray:
    """The ``size`` weights of the largest likelihood, less ``ridge`` times their squares (Newton's method)."""
    weights = np.zeros(size)
    for _ in range(steps):
        slope, curve = slopes_at(weights)
        step = np.linalg.solve(curve + ridge * np.eye(size), slope - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_preferences(better: np.ndarray, worse: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights under which each row of ``better`` is preferred to that of ``worse``."""
    return climb(lambda weights: slopes(better - worse, weights), better.shape[1], ridge)


def preferred_pairs(taught: DataFrame, names: list[str], n_good: int, n_bad: int) -> DataFrame:
    """Differences of the columns ``names`` between good and bad rows; every row of ``taught`` is in some pair."""
    good, bad = (assign_surrogate_keys(taught.filter(F.col("good") == flag), "place", ["id"]).select(
        "place", F.array(*names).alias(side)) for flag, side in ((True, "better"), (False, "worse")))
    many, few, n_few = (good, bad, n_bad) if n_good >= n_bad else (bad, good, n_good)
    met = F.explode(F.sequence(F.lit(0), F.lit(MEETINGS - 1)))
    partner = (F.col("place") + F.col("met")) % n_few + 1
    pairs = many.withColumn("met", met).withColumn("place", partner).join(few, "place")
    return pairs.select(F.zip_with("better", "worse", lambda b, w: b - w).alias("gaps"))


def learn_quality(taught: DataFrame, names: list[str]) -> tuple[np.ndarray, float]:
    """(weights, cut) over the columns ``names`` of all rows of ``taught``, which also has ``id`` and ``good``.

    Spark adds up each step's gradient over all pairs.  Without both labels all scores
    are equal and at the cut.  The cut's rank is exact to a hundred-thousandth of the rows.
    """
    n, n_good, *spreads = taught.agg(F.count("*"), F.count_if("good"), *map(F.stddev_pop, names)).first()
    n_bad = n - n_good
    if not n_good or not n_bad:
        return np.zeros(len(names)), 0.0
    spread = np.array(spreads) + 1e-3
    pairs = preferred_pairs(taught, names, n_good, n_bad).checkpoint()

    def slopes_at(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(weights) + 1, len(weights)))
            for batch in batches:
                gaps = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(weights)) / spread
                total += np.vstack(slopes(gaps, weights))
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["total"])

        parts = [r.total for r in pairs.mapInArrow(add_up, "total array<double>").collect()]
        total = np.sum(parts, axis=0).reshape(-1, len(weights))
        return total[0], total[1:]

    weights = climb(slopes_at, len(names), RIDGE * MEETINGS * max(n_good, n_bad)) / spread
    # Between the scores whose ranks are the number of bad labels and the next.
    ranks = [(n_bad - 0.5) / n, (n_bad + 0.5) / n]
    low, high = taught.agg(F.percentile_approx(weighted(names, weights), ranks, 100_000)).first()[0]
    return weights, low + (high - low) * n_good / n


def weighted(names: list[str], weights: np.ndarray) -> Column:
    """The sum of the columns ``names``, each times its weight."""
    return sum((F.col(n) * float(w) for n, w in zip(names, weights)), F.lit(0.0))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """(``id``, ``score``, ``predicted``) of every row of ``docs``.

    ``score`` lies between 0 and 1 and ``predicted`` is 1 from ``CUT`` upwards.  Only
    the text's statistics count.  The model learns from every labelled row for which
    ``learn_from``, a condition over ``labels``, holds.  Null and empty texts are scored
    as texts without words; null labels teach nothing; repeated rows get equal scores;
    an empty table gives an empty one.
    """
    names = list(FEATURES)
    rows = docs.select(named(id).alias("id"), named(text).alias("text"))
    points = with_statistics(rows).select(
        "id", *[F.expr(expression).cast("double").alias(name) for name, (expression, _) in FEATURES.items()]
    ).checkpoint()
    known = labels.filter(learn_from).select(named(id).alias("id"), (named(label) == 1).alias("good")).dropna()
    weights, cut = learn_quality(points.join(known, "id").checkpoint(), names)
    score = 1 / (1 + F.exp(F.lit(cut - float(np.log(CUT / (1 - CUT)))) - weighted(names, weights)))
    return points.select(F.col("id").alias(id), score.alias("score"), (score >= CUT).cast("int").alias("predicted"))
