import random

import pytest

from starloom.llm.similar_texts import link_similar_texts


def grams(text, size):
    words = (text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, threshold, size):
    """{index: (class, links, copies)} by comparing every pair."""
    sets = [grams(t, size) for t in texts]
    links = [[] for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) - 1e-9:
                links[i].append(j)
                links[j].append(i)
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(texts))]
    return {i: (root[i], len(links[i]), sum(sets[j] == sets[i] for j in links[i])) for i in range(len(texts))}


@pytest.mark.parametrize("limit, tile", [(2000, 1000), (20, 8)])
def test_equals_brute_force(spark, limit, tile):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    line = " ".join(rng.choices(vocabulary, k=14))
    texts = ["", None, " \n", "one", "one", "one two", "one  two", line]
    for group in (1, 1, 1, 2, 3, 60):
        base = rng.choices(vocabulary, k=rng.randint(40, 120))
        for _ in range(group):
            copy = base.copy()
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [line + " " + " ".join(rng.choices(vocabulary, k=60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key int, body string").repartition(3)
    got = link_similar_texts(docs, "key", "body", limit=limit, tile=tile).collect()
    assert {r.key: (r.class_id, r.n_links, r.n_copies) for r in got} == brute_force(texts, 0.8, 5)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, None), (1, "x y"), (1, "x  y")],
                                 "doc_id int, text string")
    got = sorted(((r.doc_id or 0), (r.class_id or 0), r.n_links) for r in link_similar_texts(docs).collect())
    assert got == [(0, 0, 1), (0, 0, 1), (1, 1, 0), (1, 1, 1), (1, 1, 1)]
    assert link_similar_texts(docs.limit(0)).count() == 0


def test_pairs_are_found_in_mixed_nodes_that_split_twice(spark):
    # Made-up texts: every word stands in a third of them, and each second text is the one before with five more words.
    rng = random.Random(5)
    rows = []
    for pair in range(2000):
        words = rng.sample(range(75), 25)
        rows += [(2 * pair, " ".join(f"w{w}" for w in words[:20])), (2 * pair + 1, " ".join(f"w{w}" for w in words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = link_similar_texts(docs, words=1, limit=3)
    assert got.filter("class_id != doc_id - doc_id % 2 or n_links != 1").count() == 0
