import collections
import random

import pytest
from pyspark.sql import functions as F

from starloom.llm.repeated_passages import COVERS, remove_repeated_passages


def brute_force(texts, length):
    """(kept bytes, removed, spans) of each text by listing every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), spans))
    return out


@pytest.mark.parametrize("modulus", COVERS)
def test_any_two_positions_meet_in_the_cover(modulus):
    differences = {(a - b) % modulus for a in COVERS[modulus] for b in COVERS[modulus]}
    assert differences == set(range(modulus))


@pytest.mark.parametrize("length", [5, 30, 200])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    words = ["".join(rng.choice("abcé ") for _ in range(rng.randint(1, 12))) for _ in range(400)]
    passages = ["".join(rng.choices(words, k=rng.randint(1, 6 * length // 5))) for _ in range(8)]
    texts = ["", None, "x" * (3 * length), "short", passages[0], passages[0]]
    for _ in range(60):
        parts = ["".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(3)]
        texts.append(parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[:rng.randint(0, 900)] + parts[2])
    rows = [(i, t, i % 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id int, body string, n_bytes int").repartition(3)
    got = remove_repeated_passages(docs, "body", length, block_bytes=5000, bucket_bytes=2000).orderBy("id").collect()
    assert [(bytes(r.body), r.n_removed, r.n_spans) for r in got] == brute_force(texts, length)
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([], "`a.b` string, text string, row int")
    assert remove_repeated_passages(docs).columns == ["a.b", "row", "text", "n_bytes", "n_removed", "n_spans"]
    assert remove_repeated_passages(docs).count() == 0
    docs = spark.range(4).select(F.col("id").alias("block"), F.lit("y" * 250).alias("text"), F.lit(None).alias("rows"))
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [250] * 4
