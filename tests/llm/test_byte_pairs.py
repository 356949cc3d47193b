import hashlib
import os
import random

import pytest

from starloom.llm.byte_pairs import Tokenizer, add_tokens


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(rank_file):
    with open(rank_file, "rb") as file:
        return Tokenizer(file.read())


def test_parts_give_the_tokens_of_the_whole(codec):
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice("abc XYZ 012 \n\t.,'s're éßя中。  ! \x1c") for _ in range(rng.randint(0, 80)))
        whole = codec._split.encode_ordinary(text)
        assert codec.encode(text, size=7).tolist() == whole
        assert codec.decode(codec.encode(text)) == text.encode()


@pytest.mark.parametrize("after", ["", "a", "  !", "\n"])
def test_blank_runs_are_split_as_the_pattern_does(codec, after):
    for blank in (" " * 1500, "\n" * 1200, " \n" * 700):
        text = "word" + blank + after
        assert codec.encode(text).tolist() == codec._split.encode_ordinary(text)


def test_very_long_texts(codec):
    for text in (" " * 2_000_000, "a" * 1_000_000, "é!" * 500_000, "中" * 500_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_columns_and_odd_rows(spark, rank_file):
    docs = spark.createDataFrame([(1, "Hé <|endoftext|>", 5), (2, None, 6), (2, "", 7)],
                                 "id int, text string, n_tokens int")
    first, *empty = add_tokens(docs, rank_file, keep_ids=True).collect()
    assert first.n_tokens == len(first.token_ids) > 3
    assert first.decoded_sha256 == hashlib.sha256("Hé <|endoftext|>".encode()).hexdigest()
    assert {(r.n_tokens, r.ids_sha256) for r in empty} == {(0, hashlib.sha256(b"").hexdigest())}
    assert add_tokens(docs.limit(0), rank_file).count() == 0
