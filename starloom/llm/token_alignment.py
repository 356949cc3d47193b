"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text into byte ranges.  Tokens whose ranges overlap belong
together, directly or through others, and form a group: the shortest stretches that
both cut out whole.  Every token points to the farthest-right token that overlaps it;
replacing each pointer by its target's own pointer doubles the distance covered, so
after a few vectorised steps every token points to its group's last one.

Two tokens of one group are linked.  How many documents link a pair of ids tells
which id of the one vocabulary stands for which of the other.  These counts cover the
whole corpus: documents are kept in bundles, each bundle asks once for the counts of
its distinct pairs, and no table of all pairs is sent around.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm import text_arrays as A
from starloom.llm.arrow_maps import named
from starloom.llm.byte_pairs import Tokenizer
from starloom.session import shared_dir

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteLevelBpe:
    """A byte-level BPE vocabulary with its merges, from the contents of a tokenizer's JSON file."""

    def __init__(self, content: bytes):
        model = json.loads(content)["model"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain}
        shown |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ordered = [*sorted(shown, key=shown.get), *("".join(m) for m in merges)]
        self.pieces = [b""] * (1 + max(model["vocab"].values()))
        for piece, number in model["vocab"].items():
            if all(c in shown for c in piece):
                self.pieces[number] = bytes(shown[c] for c in piece)
        self._ids = np.array([model["vocab"][piece] for piece in ordered], np.int64)
        self._codec = Tokenizer(b"\n".join(
            base64.b64encode(self.pieces[number]) + b" %d" % rank for rank, number in enumerate(self._ids)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text after a space; strings of special tokens count as ordinary text."""
        return [self._ids[self._codec.encode(" " + text)] for text in texts]


class PieceModel:
    """A sentencepiece model, from the contents of its file; it adds the leading space itself."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = [
            bytes([int(self._model.id_to_piece(k)[3:-1], 16)]) if self._model.is_byte(k)
            else self._model.id_to_piece(k).replace("▁", " ").encode()
            for k in range(self._model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def _vocabularies(first: bytes, second: bytes) -> tuple[ByteLevelBpe, PieceModel]:
    return ByteLevelBpe(first), PieceModel(second)


def groups_of_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every A and every B token, given the ascending byte offsets at which they end.

    Both cover the same bytes.  A token that ends where its farthest overlapping token
    ends closes the group; of the two, the A token is the terminal one.
    """
    n = len(a_ends)
    over = np.searchsorted(b_ends, a_ends)
    target = np.concatenate([np.where(b_ends[over] > a_ends, n + over, np.arange(n)),
                             np.searchsorted(a_ends, b_ends)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    number = np.cumsum(target[:n] == np.arange(n)) - 1
    return number[target[:n]], number[target[n:]]


def _written(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(characters, length by token) of ``a1,a2|b1;a3|b2,b3;`` for the groups in order."""
    groups = a_group[-1] + 1 if len(a) else 0
    a_until, b_until = (np.cumsum(np.bincount(g, minlength=groups)) for g in (a_group, b_group))
    place = np.concatenate([np.arange(len(a)) + np.concatenate([[0], b_until])[a_group],
                            np.arange(len(b)) + a_until[b_group]])
    ids = np.empty(len(place), np.int64)
    ids[place] = np.concatenate([a, b])
    every = np.arange(ids.max(initial=0) + 1)
    width = len(str(every[-1]))
    digits = np.zeros((len(every), width + 1), np.uint8)
    for k in range(width):
        power = 10 ** (width - 1 - k)
        digits[:, k] = np.where((every >= power) | (power == 1), 48 + every // power % 10, 0)
    marks = digits[ids]
    marks[:, width] = ord(",")
    marks[a_until + np.concatenate([[0], b_until[:-1]]) - 1 if groups else [], width] = ord("|")
    marks[a_until + b_until - 1, width] = ord(";")
    return marks[marks > 0], (marks > 0).sum(axis=1)


def _held(ids: np.ndarray, group: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, times, group) of the distinct ids of each group."""
    keys, times = np.unique(group * vocabulary + ids, return_counts=True)
    return keys % vocabulary, times, keys // vocabulary


def _linked(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, group_text: np.ndarray,
            sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, links) of the id pairs that each text links; a pair is ``a * sizes[1] + b``."""
    a, a_times, a_group = _held(a, a_group, sizes[0])
    b, b_times, b_group = _held(b, b_group, sizes[1])
    width = np.bincount(b_group, minlength=len(group_text))
    first = np.cumsum(width) - width
    repeat = width[a_group]
    left = np.repeat(np.arange(len(a)), repeat)
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat - first[a_group], repeat)
    space = sizes[0] * sizes[1]
    keys, at = np.unique(group_text[a_group[left]] * space + a[left] * sizes[1] + b[right], return_inverse=True)
    links = np.bincount(at, weights=a_times[left] * b_times[right], minlength=len(keys)).astype(np.int64)
    return keys // space, keys % space, links


def _bundle(texts: list[bytes], first: ByteLevelBpe, second: PieceModel) -> tuple[list, np.ndarray, np.ndarray]:
    """(figures, digest, pair positions and links by text; distinct pairs; texts that hold each)."""
    whole = [t.decode(errors="replace") for t in texts]
    tokens = []
    for text, a, b in zip(texts, first.encode(whole), second.encode(whole)):
        same = text and all(b"".join([v.pieces[k] for k in ids.tolist()]) == b" " + text
                            for v, ids in ((first, a), (second, b)))
        tokens.append((a, b) if same else (a[:0], b[:0]))
    sides, ends = [], []
    for side, vocabulary in enumerate((first, second)):
        ids = np.concatenate([t[side] for t in tokens])
        sides.append(ids)
        ends.append(np.cumsum(np.array([len(p) for p in vocabulary.pieces])[ids]))
    a_text, b_text = (np.repeat(np.arange(len(texts)), [len(t[side]) for t in tokens]) for side in (0, 1))
    if not len(a_text):
        return [((0, 0, 0, 0), "", b"", b"")] * len(texts), np.zeros(0, np.int64), np.zeros(0, np.int64)
    a_group, b_group = groups_of_tokens(*ends)
    group_text = a_text[np.searchsorted(a_group, np.arange(a_group[-1] + 1))]
    marks, width = _written(*sides, a_group, b_group)
    counts = [np.bincount(x, minlength=len(texts)) for x in (a_text, b_text, group_text)]
    until = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(counts[0] + counts[1])])]
    holder, pairs, links = _linked(*sides, a_group, b_group, group_text, tuple(len(v.pieces) for v in (first, second)))
    distinct, position, texts_with = np.unique(pairs, return_inverse=True, return_counts=True)
    edges = np.searchsorted(holder, np.arange(len(texts) + 1))
    found = []
    for k in range(len(texts)):
        part = slice(edges[k], edges[k + 1])
        figures = (*(int(c[k]) for c in counts), int(links[part].sum()))
        digest = hashlib.sha256(marks[until[k]:until[k + 1] - 1]).hexdigest() if counts[0][k] else ""
        found.append((figures, digest, position[part].astype(np.uint32).tobytes(), links[part].astype(np.uint32).tobytes()))
    return found, distinct, texts_with


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text",
                 bundle_bytes: int = 1 << 21) -> DataFrame:
    """``docs`` without its text, with how two tokenizers' tokens of that text belong together.

    ``byte_level_file`` (JSON) gives the A tokens of a space and the text,
    ``piece_file`` (sentencepiece) the B tokens of the text, to which the model adds
    the space.  New columns, replacing others of their names: ``n_a``, ``n_b`` tokens;
    ``n_groups``; ``n_links``, pairs of an A and a B token in one group; ``n_best``, links
    whose pair of ids is linked in no fewer documents than any other pair with that A id;
    ``count_sum``, those numbers of documents summed over the links; and
    ``groups_sha256``, of the ids in order, written like ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, and neither has a text that the tokens of
    either side don't spell byte for byte: all zeros, and an empty digest.  Every row
    is a document of its own, repeated ones too.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))
    new = [*COUNTS, "n_best", "count_sum", "groups_sha256"]
    rest = [c for c in docs.columns if c != text and c not in new]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *map(named, rest)).alias("row"), named(text).alias("text"))
    row = packed.schema["row"].dataType
    kept = T.StructType([T.StructField("row", row)]).add("bundle", "string")
    for name in COUNTS:
        kept.add(name, "long")
    kept = kept.add("digest", "string").add("positions", "binary").add("links", "binary")
    written = T.StructType([*kept, *T.StructType.fromDDL("pairs array<bigint>, held array<bigint>")])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(*(f.value for f in files))
        for batch in batches:
            data, offsets = A.text_bytes(batch.column("text"))
            for low, high in A.spans_of_texts(offsets, bundle_bytes):
                texts = [data[offsets[k]:offsets[k + 1]].tobytes() for k in range(low, high)]
                found, pairs, held = _bundle(texts, *vocabularies)
                rows = pa.concat_arrays([batch.column("row").slice(low, high - low), pa.nulls(1, batch.column("row").type)])
                found.append(((None,) * len(COUNTS), None, None, None))
                columns = [rows, pa.array([uuid.uuid4().hex] * len(rows)),
                           *(pa.array([f[0][k] for f in found], pa.int64()) for k in range(len(COUNTS))),
                           *(pa.array([f[k] for f in found], t) for k, t in ((1, pa.string()), (2, pa.binary()), (3, pa.binary()))),
                           *(pa.array([None] * (len(rows) - 1) + [x], pa.list_(pa.int64())) for x in (pairs, held))]
                yield pa.RecordBatch.from_arrays(columns, written.names)

    folder = f"{shared_dir(spark)}/token-alignment-{uuid.uuid4().hex}"
    packed.mapInArrow(align, written).write.parquet(folder)
    aligned, bundles = (spark.read.schema(written).parquet(folder) for _ in range(2))

    asked = bundles.filter("pairs is not null").select(
        "bundle", F.posexplode(F.arrays_zip("pairs", "held")).alias("position", "x")
    ).select("bundle", "position", F.col("x.pairs").alias("pair"), F.col("x.held").alias("held"))
    width = sentencepiece.SentencePieceProcessor(model_proto=files[1].value).get_piece_size()
    counted = asked.groupBy("pair").agg(F.sum("held").alias("count")).withColumn("a", F.expr(f"pair div {width}"))
    most = counted.groupBy("a").agg(F.max("count").alias("most"))
    counted = counted.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.join(counted, "pair").select("bundle", "position", "count", "best")

    def sums(key, documents: pa.Table, answered: pa.Table) -> pa.Table:
        count, best = np.zeros(answered.num_rows, np.int64), np.zeros(answered.num_rows, np.int64)
        at = answered.column("position").to_numpy()
        count[at] = answered.column("count").to_numpy()
        best[at] = answered.column("best").to_numpy(zero_copy_only=False)
        n_best, total = [], []
        for positions, links in zip(documents.column("positions"), documents.column("links")):
            at, times = (np.frombuffer(x.as_py(), np.uint32).astype(np.int64) for x in (positions, links))
            n_best.append(int(best[at] @ times))
            total.append(int(count[at] @ times))
        return pa.table([documents.column("row"), *(documents.column(c) for c in COUNTS), pa.array(n_best, pa.int64()),
                         pa.array(total, pa.int64()), documents.column("digest")], ["row", *new])

    out = T.StructType([aligned.schema["row"]])
    for name in new[:-1]:
        out.add(name, "long")
    summed = aligned.filter("row is not null").select(*kept.names).groupBy("bundle").cogroup(
        answers.groupBy("bundle")).applyInArrow(sums, out.add(new[-1], "string"))
    return summed.select(*[F.col("row").getField(c).alias(c) for c in rest], *new)
