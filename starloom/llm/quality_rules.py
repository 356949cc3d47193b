"""Quality rules: fixed minimum rules, then robust multivariate outliers.

What is normal differs between languages and sources, so each (language,
source) cell gets its own centre and covariance of a few text statistics.
They come from the minimum covariance determinant (MCD): the estimates of the
most concentrated share of the texts, which junk cannot distort.  Starting at
the medians, concentration steps repeat: measure Mahalanobis distances, keep
the nearest share, estimate again.  A text is rejected when its distance
exceeds the chi-squared quantile of ``tail``.

All steps are mergeable aggregates over every row.  A hot cell costs each task
one partial row, and the estimates of a cell, never its texts, are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_maps import named
from starloom.llm.text_statistics import with_statistics

#: Feature: (expression over the text's counts, smallest standard deviation taken as meaningful).
FEATURES: dict[str, tuple[str, float]] = {
    "word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.08),
    "symbols": ("sqrt(n_symbols / greatest(n_words, 1))", 0.08),
    "capitals": ("sqrt(n_upper / greatest(word_chars, 1))", 0.05),
    "marks": ("sqrt(n_marks / greatest(word_chars, 1))", 0.05),
    "short_words": ("n_short_words / greatest(n_words, 1)", 0.06),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.08),
    "repeated_words": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.12),
}


#: Tasks among which the rows of one cell are spread.
SALTS = 32


def chi_squared_quantile(p: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    k = 2 / (9 * degrees)
    return degrees * (1 - k + NormalDist().inv_cdf(p) * k ** 0.5) ** 3


def _squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance from the cell's ``centre`` by its ``precision`` (row by row)."""
    gap = [F.col(n) - F.col("centre")[i] for i, n in enumerate(names)]
    terms = [gap[i] * gap[j] * F.col("precision")[i * len(names) + j] * (1 if i == j else 2)
             for i in range(len(names)) for j in range(i, len(names))]
    return sum(terms[1:], terms[0])


def _estimates(points: DataFrame, floors: dict[str, float]) -> DataFrame:
    """(cell, centre, precision) of the points; floors keep the covariance regular."""
    names = list(floors)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    moments = points.groupBy("cell").agg(
        F.array(*[F.avg(n) for n in names]).alias("centre"),
        F.array(*[F.coalesce(F.covar_pop(a, b), F.lit(0.0)) for a, b in pairs]).alias("covariance"))
    upper, base = np.triu_indices(len(names)), np.diag(np.square(list(floors.values())))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inverse = []
            for values in frame["covariance"]:
                full = np.zeros_like(base)
                full[upper] = values
                inverse.append(np.linalg.inv(full + np.triu(full, 1).T + base).ravel())
            yield pd.DataFrame({"cell": frame["cell"], "centre": frame["centre"], "precision": inverse})

    return moments.mapInPandas(invert, "cell string, centre array<double>, precision array<double>").checkpoint()


def robust_distances(points: DataFrame, floors: dict[str, float], share: float = 0.75,
                     rounds: int = 4) -> DataFrame:
    """``points`` plus ``distance``: squared robust Mahalanobis distance within the row's ``cell``.

    ``points`` has a string ``cell``, a boolean ``eligible`` (rows that may shape
    the estimates) and one double column per key of ``floors``.  A cell without
    eligible rows gives null distances.
    """
    names = list(floors)
    # A hot cell's rows meet its estimates in several tasks.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    points = points.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    fit = points.filter("eligible").select("cell", "salt", *names)

    def beside(rows: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(estimates.select("*", salts), ["cell", "salt"], how)

    start = fit.groupBy("cell").agg(
        F.array(*[F.percentile_approx(n, 0.5) for n in names]).alias("centre"))
    weights = np.diag(1 / np.square(list(floors.values()))).ravel().tolist()
    cells = start.withColumn("precision", F.array(*map(F.lit, weights))).checkpoint()
    distance = _squared_distance(names)
    for _ in range(rounds):
        near = beside(fit, cells).select("cell", "salt", *names, distance.alias("distance"))
        limits = near.groupBy("cell").agg(F.percentile_approx("distance", share).alias("limit"))
        cells = _estimates(beside(near, limits).filter("distance <= limit"), floors)
    # The kept share is narrower than the whole: rescale so that the median distance is that of chi-squared.
    middle = beside(fit, cells).groupBy("cell").agg(F.percentile_approx(distance, 0.5).alias("middle"))
    cells = cells.join(middle, "cell").withColumn(
        "scale", F.greatest(F.lit(1.0), F.col("middle") / chi_squared_quantile(0.5, len(names))))
    return beside(points, cells, "left").withColumn(
        "distance", distance / F.col("scale")).drop("centre", "precision", "middle", "scale", "salt")


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_words: int = 50, max_repeat_percent: int = 50, min_cell: int = 200,
                  tail: float = 1e-9) -> DataFrame:
    """``docs`` without the text, plus its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them lie in a three-word window that recurs.
    ``kept`` is false for those and for outliers of their cell.

    A source with fewer than ``min_cell`` sound texts in a language shares one
    cell with the language's other small sources.  Null languages and sources
    are cells of their own; null and empty texts fail the base rules; repeated
    rows are judged alike; an empty table gives an empty one.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counted = with_statistics(docs, text).withColumn("base_failed", failed).checkpoint()
    place = [named(lang), named(source)]
    sizes = counted.filter(~F.col("base_failed")).groupBy(
        F.to_json(F.struct(*[c.alias(n) for c, n in zip(place, "ls")])).alias("own_cell")).count()
    sizes = sizes.filter(F.col("count") >= min_cell).select("own_cell")
    features = [F.expr(e).cast("double").alias(f"f_{n}") for n, (e, _) in FEATURES.items()]
    points = counted.select(
        F.struct("*").alias("row"), (~F.col("base_failed")).alias("eligible"), *features,
        F.to_json(F.struct(*[c.alias(n) for c, n in zip(place, "ls")])).alias("own_cell"),
        F.to_json(F.struct(place[0].alias("l"))).alias("wide_cell"))
    points = points.join(sizes.withColumn("large", F.lit(True)), "own_cell", "left").withColumn(
        "cell", F.when(F.col("large"), F.col("own_cell")).otherwise(F.col("wide_cell")))
    judged = robust_distances(points.drop("own_cell", "wide_cell", "large").checkpoint(),
                              {f"f_{n}": floor for n, (_, floor) in FEATURES.items()})
    usual = F.coalesce(F.col("distance") <= chi_squared_quantile(1 - tail, len(FEATURES)), F.lit(True))
    rest = [F.col("row").getField(c).alias(c) for c in counted.columns if c not in ("distance", "kept")]
    return judged.select(*rest, "distance", (~F.col("row.base_failed") & usual).alias("kept"))
