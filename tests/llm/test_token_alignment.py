import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm.token_alignment import align_tokens, groups_of_tokens


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, files):
    """Figures of every text, by plain loops over the two libraries' own tokens."""
    bpe = Tokenizer.from_file(files[0])
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    grouped = []
    for text in texts:
        ends, position = {}, 0
        encoded = bpe.encode(" " + text, add_special_tokens=False) if text else None
        a, b = (encoded.ids, model.encode(text)) if text else ([], [])
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(sorted(set(range(256)) - set(plain)))}
        a_bytes = [bytes(shown[c] for c in bpe.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [model.id_to_piece(i)]]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            grouped.append([])
            continue
        for side, ids, pieces in ((0, a, a_bytes), (1, b, b_bytes)):
            position = 0
            for i, piece in zip(ids, pieces):
                position += len(piece)
                ends.setdefault(position, [None, None])[side] = i
        groups, left, right = [], [], []
        for _, (i, j) in sorted(ends.items()):
            left += [i] * (i is not None)
            right += [j] * (j is not None)
            if i is not None and j is not None:
                groups.append((left, right))
                left, right = [], []
        grouped.append(groups)
    links = [Counter((i, j) for a, b in g for i in a for j in b) for g in grouped]
    held = Counter(pair for c in links for pair in c)
    most = defaultdict(int)
    for (i, _), count in held.items():
        most[i] = max(most[i], count)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), c.total(),
             sum(n for p, n in c.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in c.items()),
             hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g).encode()).hexdigest()
             if g else "") for g, c in zip(grouped, links)]


def test_equals_plain_loops(spark, files):
    rng = random.Random(8)
    words = ["the", "tokenizer", "Überraschung", "你好世界", "1234567", "aaaaaaaaaaaaa", "👩‍👩‍👧", "<s>", "<|endoftext|>", "\n\n", "   ", "x\ty"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(120)]
    texts += ["", None, " ", "a", "▁ under", "\x00", "the the the", "the the the", "a" * 30_000, "word " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = align_tokens(docs, *files, bundle_bytes=3000).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute_force(texts, files)


def test_groups_end_where_both_sides_end():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        a, b = (np.union1d(rng.choice(n, rng.integers(0, n), replace=False) + 1, [n]) for _ in range(2))
        common = np.intersect1d(a, b)
        got = groups_of_tokens(a, b)
        assert all((g == np.searchsorted(common, ends)).all() for g, ends in zip(got, (a, b)))


def test_odd_tables(spark, files):
    docs = spark.createDataFrame([(1, None, 7), (1, "", 7), (None, "one", 7)], "doc_id int, text string, n_a int")
    got = {tuple(r)[:6] for r in align_tokens(docs, *files).collect()}
    assert got == {(1, 0, 0, 0, 0, 0), (None, 1, 1, 1, 1, 1)}
    assert align_tokens(docs.limit(0), *files).count() == 0
