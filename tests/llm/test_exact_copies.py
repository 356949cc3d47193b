import hashlib
import random

import pytest

from starloom.llm.exact_copies import find_exact_copies


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_equals_grouping_by_text(spark, keep, best):
    rng = random.Random(5)
    texts = ["same"] * 150 + [rng.choice("ab ") * rng.randint(0, 12) for _ in range(150)] + ["Same", "same ", None, "é" * 100_000]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "key long, body string").repartition(40)
    groups = {}
    for key, text in zip(ids, texts):
        groups.setdefault(text or "", []).append(key)
    want = {(key, best(g), len(g), key == best(g), hashlib.sha256(text.encode()).hexdigest())
            for text, g in groups.items() for key in g}
    assert {tuple(r) for r in find_exact_copies(docs, "key", "body", keep, fan=3).collect()} == want


def test_odd_rows(spark):
    rows = [(None, "a", 1), (2, "a", 1), (2, "a", 2), (None, "b", 3), (None, "b", 4), (None, "c", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept int")
    for keep in ("smallest", "largest"):
        got = sorted((r.text_sha256, r.kept, r.doc_id or 0, r.keep_id or 0, r.group_size)
                     for r in find_exact_copies(docs, keep=keep).collect())
        a, b, c = (hashlib.sha256(t).hexdigest() for t in (b"a", b"b", b"c"))
        assert got == sorted([(a, False, 0, 2, 3), (a, False, 2, 2, 3), (a, True, 2, 2, 3),
                              (b, False, 0, 0, 2), (b, True, 0, 0, 2), (c, True, 0, 0, 1)])
    assert find_exact_copies(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_exact_copies(docs, keep="first")
