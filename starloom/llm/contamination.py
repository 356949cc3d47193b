"""Finding benchmark items in documents, allowing for a few edits.

The q-gram lemma: an item of ``m`` characters that occurs with at most ``e`` edits
shares at least ``m + 1 - q * (e + 1)`` of its character q-grams with the place, and
their diagonals (place in the document less place in the item) differ by at
most ``e``.  So shared q-grams are counted in diagonal bands of width ``2 * e + 1``
that overlap by half; one of them holds every q-gram of an occurrence.  Only
bands that reach the bound are aligned with the item, inside the band.

Benchmark items are looked up in an index of bounded size that every task holds.
A larger benchmark takes several such indexes, each seen by all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.arrow_maps import named
from starloom.llm.text_arrays import spans_of_texts

_STEP = np.uint32(0x01000193)


def _folded() -> np.ndarray:
    """Per code point of the first plane: its lower case, or a blank for white space."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        character = chr(code)
        if character.isspace():
            table[code] = 32
        elif len(low := character.lower()) == 1:
            table[code] = ord(low)
    return table


_FOLD = _folded()


def characters(text: str) -> np.ndarray:
    """Code points of ``text`` in lower case, with any white space as a blank."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < len(_FOLD), _FOLD[np.minimum(codes, len(_FOLD) - 1)], codes)


def qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit hash of each ``q`` consecutive code points."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint32)
    total = np.zeros(n, np.uint32)
    for k in range(q):
        total = (total ^ codes[k:k + n]) * _STEP
        total ^= total >> np.uint32(15)
    return total


@dataclass
class Index:
    """The q-grams of some benchmark items, sorted, with where they stand."""

    items: list[np.ndarray]
    edits: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    maybe: np.ndarray

    @classmethod
    def build(cls, texts: list[str], q: int, edit_share: float) -> "Index":
        items = [characters(t) for t in texts]
        lengths = np.array([len(i) for i in items], np.int64)
        # Short items get a smaller edit budget, so that the lemma still asks for shared q-grams.
        edits = np.minimum((edit_share * lengths).astype(np.int64), np.maximum((lengths - q) // (q + 1), 0))
        grams = [qgrams(i, q) for i in items]
        every = np.concatenate([*grams, np.zeros(0, np.uint32)])
        order = np.argsort(every, kind="stable")
        counts = [len(g) for g in grams]
        maybe = np.zeros(1 << 20, bool)
        maybe[every >> np.uint32(12)] = True
        return cls(items, edits, every[order], np.repeat(np.arange(len(items)), counts)[order],
                   np.concatenate([*map(np.arange, counts), np.zeros(0, np.int64)]).astype(np.int64)[order], maybe)


def candidate_bands(codes: np.ndarray, edges: np.ndarray, index: Index, q: int) -> np.ndarray:
    """Rows of (text, item, lowest diagonal) whose shared q-grams reach the lemma's bound.

    ``codes`` holds several texts end to end; ``edges`` has where each begins, and the end.
    """
    grams = qgrams(codes, q)
    at = np.flatnonzero(index.maybe[grams >> np.uint32(12)])
    owner = np.searchsorted(edges, at, "right") - 1
    inside = at + q <= edges[owner + 1]
    at, owner = at[inside], owner[inside]
    low, high = (np.searchsorted(index.grams, grams[at], side) for side in ("left", "right"))
    hits = high - low
    entry = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
    owner, at, item, place = np.repeat(owner, hits), np.repeat(at, hits), index.item[entry], index.place[entry]
    lengths = np.array([len(i) for i in index.items], np.int64)
    bound = np.maximum(lengths + 1 - q * (index.edits + 1), 1)
    # A text that shares too few q-grams with an item on all diagonals needs no bands.
    _, pair, total = np.unique(owner * len(lengths) + item, return_inverse=True, return_counts=True)
    enough = total[pair] >= bound[item]
    owner, at, item, place = (x[enough] for x in (owner, at, item, place))
    # Diagonals are shifted by the item's length to stay above 0.
    band = (at - edges[owner] - place + lengths[item]) // (index.edits[item] + 1)
    keys = np.concatenate([np.stack([owner, item, band]), np.stack([owner, item, band - 1])], axis=1).T
    # An item's q-gram counts once in a band, however often the text repeats it there.
    keys = np.unique(np.column_stack([keys, np.tile(place, 2)]), axis=0)[:, :3] if len(keys) else keys
    if not len(keys):
        return np.zeros((0, 3), np.int64)
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    counts, keys = np.diff(np.append(first, len(keys))), keys[first]
    keys = keys[counts >= bound[keys[:, 1]]]
    keys[:, 2] = keys[:, 2] * (index.edits[keys[:, 1]] + 1) - lengths[keys[:, 1]]
    return keys


def banded_alignment(item: np.ndarray, text: np.ndarray, diagonal: int, width: int) -> tuple[int, int]:
    """(fewest edits, end in ``text``) of ``item`` within ``width`` diagonals from ``diagonal`` on.

    The occurrence may begin and end anywhere in the band.
    """
    near = text[max(diagonal, 0):diagonal + width + len(item) - 1] if diagonal + width > 0 else text[:0]
    if len(near) >= len(item):
        exact = (np.lib.stride_tricks.sliding_window_view(near, len(item)) == item).all(axis=1)
        if exact.any():
            return 0, max(diagonal, 0) + int(exact.argmax()) + len(item)
    steps, far = np.arange(width), len(item) + width
    padded = np.full(len(item) + width + 1, 0xFFFFFFFF, np.uint32)
    low, high = max(diagonal, 0), min(diagonal + len(item) + width, len(text))
    if high > low:
        padded[low - diagonal:high - diagonal] = text[low:high]
    outside = np.arange(len(item) + width + 1) + diagonal
    row = np.where((outside[:width] >= 0) & (outside[:width] <= len(text)), 0, far)
    for i, character in enumerate(item):
        edited = row + (padded[i:i + width] != character)
        dropped = np.append(row[1:], far) + 1
        row = np.minimum(edited, dropped)
        row = np.minimum.accumulate(row - steps) + steps
        row = np.where(outside[i + 1:i + 1 + width] <= len(text), row, far)
    best = int(np.argmin(row))
    return int(row[best]), diagonal + len(item) + best


def find_items(texts: list[str], index: Index, q: int, size: int = 1 << 19) -> list[tuple[int, int, int, int]]:
    """(text, item, edits, end in characters) of each item found in each text, at its best place.

    Longer texts are searched in parts of ``size`` characters that overlap by more than an occurrence.
    """
    overlap = 2 * max([len(i) for i in index.items], default=0)
    parts = [(k, start, characters(text[start:start + size + overlap]))
             for k, text in enumerate(texts) for start in range(0, len(text), size)]
    if not parts:
        return []
    edges = np.concatenate([[0], np.cumsum([len(p[2]) for p in parts])]).astype(np.int64)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for part, item, diagonal in candidate_bands(np.concatenate([p[2] for p in parts]), edges, index, q).tolist():
        text, start, codes = parts[part]
        width = 2 * (int(index.edits[item]) + 1)
        edits, end = banded_alignment(index.items[item], codes, diagonal, width)
        if edits <= index.edits[item]:
            best[text, item] = min((edits, start + end), best.get((text, item), (edits, start + end)))
    return sorted((text, item, *found) for (text, item), found in best.items())


def find_contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", edit_share: float = 0.08, q: int = 10,
                       index_chars: int = 4_000_000) -> DataFrame:
    """(``id``, ``item_id``, ``edits``, ``end_char``) for each benchmark item that a document holds.

    An item counts if it occurs whole, up to case, kinds of white space and edits
    to ``edit_share`` of its characters.  Items shorter than ``q`` characters, null
    and empty ones match nothing, nor do null and empty documents.  Repeated rows
    on either side are reported each; empty tables give an empty one.
    """
    items = benchmark.select(named(item_id).alias("item"), named(item_text).alias("text")).filter(
        F.length("text") >= q)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // index_chars
    rows = docs.select(named(id).alias(id), named(text).alias("text"))
    schema = T.StructType([T.StructField(id, rows.schema[0].dataType), T.StructField("entry", T.IntegerType()),
                           T.StructField("edits", T.IntegerType()), T.StructField("end_char", T.LongType())])
    spark, results = docs.sparkSession, []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(Index.build([r["text"] for r in part], q, edit_share))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or "" for t in batch.column(1).to_pylist()]
                edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
                for low, high in spans_of_texts(edges, 1 << 19):
                    found = find_items(texts[low:high], index.value, q)
                    if found:
                        text, item, edits, end = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([low + t for t in text])), pa.array(item, pa.int32()),
                             pa.array(edits, pa.int32()), pa.array(end, pa.int64())], schema.names)

        names = spark.createDataFrame([(k, r["item"]) for k, r in enumerate(part)], T.StructType(
            [T.StructField("entry", T.IntegerType()), T.StructField(item_id, items.schema["item"].dataType)]))
        results.append(rows.mapInArrow(search, schema).join(names, "entry").select(
            id, item_id, "edits", "end_char"))
    out = results[0]
    for result in results[1:]:
        out = out.union(result)
    return out
