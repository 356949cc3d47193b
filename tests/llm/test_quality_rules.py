import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.quality_rules import chi_squared_quantile, judge_quality, robust_distances


def counts(text):
    """(words, their characters, symbols, repeated lines, repeated words) by definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlé", k=rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


def test_statistics_and_verdicts(spark):
    rng = random.Random(6)
    clean = [prose(rng, rng.randint(60, 200)) for _ in range(300)]
    junk = [prose(rng, 100).upper() for _ in range(20)] + [prose(rng, 100).replace(" ", "$$$ ") for _ in range(20)]
    odd = ["", None, " \n\t", "\n\n", "a\na\n a\n", "one two", "a b c " * 40, "é|é " * 60]
    odd += ["".join(rng.choice("ab \n\té|") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts = clean + junk + odd
    rows = [(i, t, "en" if i % 3 else None, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    got = {r.doc_id: r for r in judge_quality(docs, min_cell=50).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert all(got[i].kept for i in range(300))
    assert not any(got[i].kept for i in range(300, 340))
    assert judge_quality(docs.limit(0)).count() == 0


def test_distances_withstand_a_quarter_of_outliers(spark):
    rng = np.random.default_rng(8)
    good = rng.multivariate_normal([1, 2], [[1, 0.8], [0.8, 1]], 900)
    bad = rng.normal([30, -30], 1, (250, 2))
    rows = [("c", True, float(a), float(b)) for a, b in np.concatenate([good, bad])]
    points = spark.createDataFrame(rows, "cell string, eligible boolean, x double, y double").repartition(3)
    got = robust_distances(points, {"x": 1e-3, "y": 1e-3}).withColumn("bad", F.col("x") > 15)
    cut = chi_squared_quantile(0.999, 2)
    share = {r.bad: r.share for r in got.groupBy("bad").agg(F.avg((F.col("distance") > cut).cast("int")).alias("share")).collect()}
    assert share[True] == 1 and share[False] < 0.02


@pytest.mark.parametrize("p, degrees, expected", [(0.95, 7, 14.07), (0.5, 7, 6.35), (0.99, 2, 9.21)])
def test_chi_squared_quantile(p, degrees, expected):
    assert chi_squared_quantile(p, degrees) == pytest.approx(expected, rel=0.02)
