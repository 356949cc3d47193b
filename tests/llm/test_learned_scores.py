"""Held-out accuracy of the learned scores, and their behaviour on odd rows.

All texts are made up: random syllables, with invented insults in some.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.quality_ranking import fit_preferences, preferred_pairs, score_quality
from starloom.llm.toxicity import fit_grades, grade_toxicity


def prose(rng, n):
    return ["".join(rng.choices(("ta", "ré", "mo", "lin", "su", "ke"), k=rng.randint(1, 4))) for _ in range(n)]


def test_preferences_recover_the_order():
    rng = np.random.default_rng(1)
    points, truth = rng.normal(size=(4000, 3)), np.array([2.0, -1.0, 0.0])
    a, b = points[:2000], points[2000:]
    wins = rng.random(2000) < 1 / (1 + np.exp(-(a - b) @ truth))
    weights = fit_preferences(np.where(wins[:, None], a, b), np.where(wins[:, None], b, a))
    assert weights == pytest.approx(truth, abs=0.25)


def test_every_labelled_row_is_compared(spark):
    for n_good, n_bad in ((70, 9), (9, 70)):
        rows = [(i, i < n_good, *(float(i == k) for k in range(79))) for i in range(79)]
        names = [f"x{k}" for k in range(79)]
        taught = spark.createDataFrame(rows, ["id", "good", *names])
        gaps = np.array([r.gaps for r in preferred_pairs(taught, names, n_good, n_bad).collect()])
        assert (gaps.max(axis=0)[:n_good] == 1).all() and (gaps.min(axis=0)[n_good:] == -1).all()


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        words = prose(rng, rng.randint(20, 200))
        bad = i % 5 == 0
        docs.append((i, " ".join(w.upper() + "!!" if i % 2 else w + " |" for w in words) if bad else " ".join(words)))
        labels.append((i, int(not bad)))
    docs += [(900, None), (900, None), (901, "")]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    labels = spark.createDataFrame([*labels, (900, None)], "doc_id int, quality int")
    got = score_quality(docs, labels, F.col("doc_id") < 400)
    held = got.join(labels, "doc_id").filter("doc_id between 400 and 599")
    assert held.filter("predicted = quality").count() >= 198
    empty = [r.score for r in got.filter("doc_id >= 900").collect()]
    assert len(empty) == 3 and len(set(empty)) == 1 and 0 <= empty[0] <= 1
    assert score_quality(docs.limit(0), labels, F.lit(True)).count() == 0
    assert score_quality(docs, labels.limit(0), F.lit(True)).filter("predicted = 1").count() == docs.count()


def test_thresholds_share_weights():
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 4, 3000)
    hits = [np.flatnonzero(rng.random(12) < g / 4) for g in grades]
    keys = np.concatenate(hits).astype(np.uint64)
    owner = np.repeat(np.arange(3000), [len(h) for h in hits])
    model = fit_grades(keys, owner, grades)
    expected = model.expected(keys, owner, 3000)
    assert (np.diff(model.thresholds) > 0).all() and (model.weights > 0).all()
    assert np.corrcoef(expected, grades)[0, 1] > 0.85


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(800):
        words = prose(rng, rng.randint(10, 300))
        if i % 4 == 0:
            for _ in range(1 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(("Grobian", "grobiané,", "GROBIANS", "éxecra", "Éxecrum")))
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(docs + [(900, None), (900, "")], "doc_id int, text string")
    labels = spark.createDataFrame(labels + [(900, None)], "doc_id int, toxic int")
    got = grade_toxicity(docs, labels.filter("doc_id < 500"))
    assert got.count() == 802 and got.filter("doc_id = 900 and not toxic").count() == 2
    held = got.withColumnRenamed("toxic", "found").join(labels, "doc_id").filter("doc_id between 500 and 799")
    assert held.filter("cast(found as int) = toxic").count() >= 297
    assert grade_toxicity(docs.limit(0), labels).count() == 0
    assert grade_toxicity(docs, labels.limit(0)).filter("toxic").count() == 0


def test_a_bounded_sample_keeps_the_share_of_toxic_texts(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(prose(rng, 20) + ["Grobian"] * (i % 10 == 0 or rng.random() < 0.15)), int(i % 10 == 0))
            for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    got = grade_toxicity(docs.drop("toxic"), docs.drop("text"), sample=200)
    assert got.agg(F.sum("severity")).first()[0] == pytest.approx(200, rel=0.25)
