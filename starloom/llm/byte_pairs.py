"""Byte-level BPE encoding and decoding with a local rank file.

The ranks are read once, where the job starts, and sent to the tasks.  Each
text is encoded whole; a long one goes to the encoder in parts, cut where the
split pattern always ends a match: after a letter that a non-letter follows.  A
very long run of white space, on which the pattern's lookahead would exhaust the
stack, is split by rule instead: all of it but a last character that text follows.
Decoding joins the raw bytes of the tokens, so characters spread over several
tokens come back intact.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from starloom.llm.arrow_maps import add_columns

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and non-letters here are such in every version of Unicode.
_SAFE_CUT = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ʯА-я一-龥])(?=[ \n\t.,;:!?0-9。、，])")
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class Tokenizer:
    """Encodes and decodes by the contents of a rank file: a base64 token and its rank per line."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._split, self._whole = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens={})
            for name, pattern in (("split", PATTERN), ("whole", r"(?s:.+)")))

    def encode(self, text: str, size: int = 1 << 16) -> np.ndarray:
        """Token ids of ``text``; strings of special tokens count as ordinary text."""
        ids, start = [], 0
        for blank in _LONG_BLANK.finditer(text):
            end = blank.end() - (blank.end() < len(text))
            ids += [*self._encode_parts(text[start:blank.start()], size),
                    self._whole.encode_ordinary(text[blank.start():end])]
            start = end
        ids += self._encode_parts(text[start:], size)
        return np.concatenate([np.array(part, np.uint32) for part in ids])

    def _encode_parts(self, text: str, size: int) -> Iterator[list[int]]:
        """Ids of parts of about ``size`` characters; together they are those of the whole."""
        start = 0
        while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
            yield self._split.encode_ordinary(text[start:cut.start()])
            start = cut.start()
        yield self._split.encode_ordinary(text[start:])

    def decode(self, ids: np.ndarray) -> bytes:
        """The raw bytes of the tokens."""
        return self._split.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> Tokenizer:
    """The tokenizer of a rank file's contents, built once per process."""
    return Tokenizer(ranks)


def add_tokens(docs: DataFrame, rank_file: str, text: str = "text", keep_ids: bool = False,
               keep_text: bool = True) -> DataFrame:
    """``docs`` with the tokens of its text and a proof that they decode.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the bytes the ids decode to), and with
    ``keep_ids`` the ids themselves as ``token_ids``.  ``keep_text=False`` drops the text.  Null and empty texts have
    no tokens; an empty table gives an empty one.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokens(column: pa.Array) -> list[pa.Array]:
        codec = tokenizer(ranks.value)
        counts, digests, decoded, kept = [], [], [], []
        for value in column:
            ids = codec.encode(value.as_py() or "")
            counts.append(len(ids))
            digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            if keep_ids:
                kept.append(ids.astype(np.int32))
        out = [pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded)]
        return out + [pa.array(kept, pa.list_(pa.int32()))] * keep_ids

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return add_columns(docs, [text], tokens, fields + ", token_ids array<int>" * keep_ids,
                       drop=() if keep_text else (text,))
