"""Per-text statistics that tell prose from junk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm import text_arrays as A
from starloom.llm.arrow_maps import add_columns

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_marks", "n_lines", "n_short_words")
SCHEMA = ", ".join(f"{c} bigint" for c in COUNTS)

_SYMBOL, _UPPER, _MARK = np.zeros((3, 256), bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[ord("A"):ord("Z") + 1] = True
_MARK[list(b"!?;:=+_~^@/\\[]{}()\"0123456789")] = True


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``COUNTS`` for each text."""
    n = len(offsets) - 1
    ink, character = ~A.WHITE[data], (data & 0xC0) != 0x80
    starts, ends, owner = A.words(data, offsets)
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(character, out=characters[1:])

    keys = A.fingerprints(data, starts, ends)
    windows, first = A.shingles(keys, owner, 3)
    again = first[A.repeats(A.within(windows, owner[first]))[0]]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[again + k] = True

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1][np.diff(offsets) > 0])
    line_ends = np.append(breaks[1:], len(data))[:len(breaks)]
    closed = np.zeros(len(breaks), bool)
    filled = line_ends > breaks
    closed[filled] = data[line_ends[filled] - 1] == 10
    line_ends = line_ends - closed
    inked = np.zeros(len(data) + 1, np.int64)
    np.cumsum(ink, out=inked[1:])
    worded = inked[line_ends] > inked[breaks]
    breaks, line_ends = breaks[worded], line_ends[worded]
    line_owner = np.searchsorted(offsets, breaks, "right") - 1
    lines = A.within(A.fingerprints(data, breaks, line_ends), line_owner)
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": A.totals(ink & character, offsets),
        "n_symbols": A.totals(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_owner[A.repeats(lines)[1]], minlength=n),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
        "n_upper": A.totals(_UPPER[data], offsets),
        "n_marks": A.totals(_MARK[data], offsets),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_short_words": np.bincount(owner[characters[ends] - characters[starts] <= 2], minlength=n),
    }


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus one bigint column for each of ``COUNTS``.

    A null text counts as an empty one: all its counts are 0.
    """
    def count(column: pa.Array) -> list[pa.Array]:
        data, offsets = A.text_bytes(column)
        parts = [count_texts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                 for a, b in A.spans_of_texts(offsets)]
        return [pa.array(np.concatenate([p[c] for p in parts]), pa.int64()) for c in COUNTS]

    return add_columns(docs, [text], count, SCHEMA, drop=(text,))
