"""Removal of every passage that the corpus holds more than once.

A byte goes if some string of ``length`` bytes covering it also starts
anywhere else, in the same text or another.  That is what a suffix array of the
corpus shows: such a start has a neighbour in suffix order that agrees with it
for ``length`` bytes.  Sorting every suffix of a large corpus at once is out of
reach, so the order is built blockwise over a difference cover:

1. The cover is a set of offsets modulo ``v`` in which any two text positions
   meet after fewer than ``v`` bytes.  Only suffixes at cover positions (about a
   tenth) are sorted first, by their leading ``length - v + 1`` bytes.  A start
   with no tied cover suffix in its next ``v`` bytes cannot repeat.
2. Tied cover suffixes are ranked further, by ``length + v - 1`` bytes.  A tie
   there settles the ``v`` starts from that position on: the insides of long
   repeats need no comparison of their own.
3. The remaining starts, near the ends of repeats, are sorted by all ``length``
   bytes, together with the starts under the first copy of each long repeat.

Suffixes are sorted one bucket at a time.  Only ties matter, so prefixes are
ordered by a 64-bit fingerprint, which keeps buckets even however common a
prefix is.  A block of texts sends each distinct prefix once and gets two bits
back for it, so a passage found in a third of all texts reaches a bucket once
per block.  Blocks and answers lie in the shared checkpoint folder; a lost
executor repeats its own tasks only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm import text_arrays as A
from starloom.llm.arrow_maps import named
from starloom.session import shared_dir

#: Perfect difference sets by modulus: every distance is the difference of one pair.
COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (1, 5, 11, 24, 25, 27),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}


def _write_blocks(docs: DataFrame, text: str, block_bytes: int) -> DataFrame:
    """Texts gathered into blocks of about ``block_bytes``, bucketed so that joins by block don't move them."""
    rest = [c for c in docs.columns if c != text]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *map(named, rest)).alias("row"), named(text).alias("text"))
    kind = packed.schema["row"].dataType
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("data", T.BinaryType()), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("rows", T.ArrayType(kind))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, made, held, parts, rows = TaskContext.get().partitionId() << 32, 0, 0, [], []

        def close() -> pa.RecordBatch:
            data = np.concatenate([p[0] for p in parts])
            lengths = np.concatenate([p[1] for p in parts])
            every = pa.concat_arrays(rows)
            whole = pa.array([0, len(lengths)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([first + made]), pa.array([len(data)]), pa.array([data.tobytes()], pa.binary()),
                 pa.ListArray.from_arrays(whole, pa.array(lengths, pa.int64())),
                 pa.ListArray.from_arrays(whole, every)], schema.names)

        for batch in batches:
            data, offsets = A.text_bytes(batch.column(1))
            for low, high in A.spans_of_texts(offsets, block_bytes):
                if parts and held + offsets[high] - offsets[low] > block_bytes:
                    yield close()
                    made, held, parts, rows = made + 1, 0, [], []
                parts.append((data[offsets[low]:offsets[high]], np.diff(offsets[low:high + 1])))
                rows.append(batch.column(0).slice(low, high - low))
                held += int(offsets[high] - offsets[low])
        if parts:
            yield close()

    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    (packed.mapInArrow(gather, schema).write.format("parquet")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("compression", "zstd").option("parquet.block.size", 4 * block_bytes)
     .option("path", f"{shared_dir(spark)}/{name}").saveAsTable(name))
    blocks = spark.table(name)
    blocks.schema  # resolved here, so that the name can go while the files stay
    spark.sql(f"DROP TABLE {name}")
    return blocks


class _Windows:
    """The suffixes that each round sorts, for one block of texts."""

    def __init__(self, length: int, data: bytes, lengths: np.ndarray):
        self.length = length
        self.modulus = max(v for v in COVERS if v == 3 or v <= 2 * length // 3)
        self.data = np.frombuffer(data, np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self.answers: list[np.ndarray] = []
        self.copies = np.zeros(0, np.int64)

    def fitting(self, starts: np.ndarray, length: int) -> np.ndarray:
        ends = self.offsets[np.searchsorted(self.offsets, starts, "right")]
        return starts[starts + length <= ends]

    def marked(self, first: np.ndarray, length: int) -> np.ndarray:
        """Flags of the bytes in ``[f, f + length)`` for any ``f``; ``first`` may begin below 0."""
        steps = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(steps, np.maximum(first, 0), 1)
        np.add.at(steps, np.minimum(first + length, len(self.data)), -1)
        return np.cumsum(steps[:-1]) > 0

    def suffixes(self, round_: int) -> tuple[np.ndarray, int]:
        """(starts, compared bytes) of a round, given the answers of those before it."""
        v = self.modulus
        if round_ == 0:
            grid = np.arange(0, len(self.data), v)[:, None] + np.array(sorted(COVERS[v]))
            grid = grid.ravel()
            return self.fitting(grid[grid < len(self.data)], self.length - v + 1), self.length - v + 1
        if round_ == 1:
            return self.fitting(self.answers[0], self.length + v - 1), self.length + v - 1
        possible = self.marked(self.answers[0] - v + 1, v) & ~self.marked(self.copies, v)
        return self.fitting(np.flatnonzero(possible), self.length), self.length

    def keys(self, round_: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, keys, index of the first of each run of equal keys), in the order of the keys."""
        starts, length = self.suffixes(round_)
        keys = A.fingerprints(self.data, starts, starts + length)
        if round_ == 0:
            keys &= ~np.uint64(0xFFFF)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        return starts[order], keys, np.flatnonzero(fresh)

    def answer(self, round_: int, ties: list[dict], count: int) -> None:
        """Take in which suffixes of a round tie, within the block or by the buckets' answers."""
        starts, keys, first = self.keys(round_)
        sizes = np.diff(np.append(first, len(keys)))
        tied, copied = sizes > 1, np.zeros(len(first), bool)
        buckets = _bucket(keys[first], count)
        for tie in ties:
            low, high = np.searchsorted(buckets, [tie["bucket"], tie["bucket"] + 1])
            for flags, bits in ((tied, tie["tied"]), (copied, tie["copied"])):
                flags[low:high] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low).astype(bool)
        self.answers.append(np.sort(starts[np.repeat(tied, sizes)]))
        if round_ == 1:
            copied = np.repeat(copied, sizes)
            copied |= ~np.isin(np.arange(len(keys)), first)
            self.copies = starts[copied]

    def removed(self) -> np.ndarray:
        """Flags of the bytes to remove, after all three rounds."""
        settled = self.fitting(np.flatnonzero(self.marked(self.answers[1], self.modulus)), self.length)
        return self.marked(np.concatenate([settled, self.answers[2]]), self.length)


def _bucket(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _pack(keys: np.ndarray, width: int) -> bytes:
    """The leading ``width`` bytes of each key."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, 8 - width:]).tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    keys = np.zeros((len(packed) // width, 8), np.uint8)
    keys[:, 8 - width:] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return keys.view(np.uint64).ravel()


def _loaded(batches: Iterator[pa.RecordBatch], length: int, count: int) -> Iterator[tuple[dict, _Windows]]:
    """Each block with the answers of the rounds that its ``ties`` hold."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {n: batch.column(n)[k] for n in batch.schema.names}
            windows = _Windows(length, row["data"].as_py(), row["lengths"].values.to_numpy(zero_copy_only=False))
            ties = row["ties"].as_py() or []
            for round_ in range(row["rounds"].as_py()):
                windows.answer(round_, [t for t in ties if t["round"] == round_], count)
            yield row, windows


_TIES = "round int, bucket bigint, tied binary, copied binary"


def _sorted_round(blocks: DataFrame, length: int, count: int, round_: int) -> DataFrame:
    """Sort a round's suffixes bucket by bucket: per block and bucket, two bits for each distinct key.

    ``tied``: another block has the key; ``copied``: an earlier one has it.
    """
    width = 8 if round_ else 6

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, windows in _loaded(batches, length, count):
            _, keys, first = windows.keys(round_)
            keys = keys[first]
            buckets, first = np.unique(_bucket(keys, count), return_index=True)
            cells = [_pack(part, width) for part in np.split(keys, first[1:])[:len(buckets)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.int64()), pa.array([row["block"].as_py()] * len(cells), pa.int64()),
                 pa.array(cells, pa.binary())], ["bucket", "block", "keys"])

    def tie(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("block")
        parts = [_unpack(k.as_py(), width) for k in cells.column("keys")]
        tied, copied = A.repeats(np.concatenate(parts))
        edges = np.cumsum([len(p) for p in parts])[:-1]
        table = pa.table({
            "block": cells.column("block"), "round": pa.array([round_] * len(parts), pa.int32()),
            "bucket": cells.column("bucket"),
            **{name: pa.array([np.packbits(f).tobytes() for f in np.split(flags, edges)], pa.binary())
               for name, flags in (("tied", tied), ("copied", copied))}})
        return table.filter(pa.array([bool(f.any()) for f in np.split(tied, edges)]))

    cells = blocks.select("block", "data", "lengths", "rounds", "ties").mapInArrow(
        send, "bucket bigint, block bigint, keys binary")
    return cells.groupBy("bucket").applyInArrow(tie, f"block bigint, {_TIES}").checkpoint()


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = 200,
                             block_bytes: int = 8 << 20, bucket_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with its text replaced by what is left of it, and counts of what went.

    ``text`` becomes binary, as a cut may fall inside a character.  Added are
    ``n_bytes`` (of the input text), ``n_removed`` and ``n_spans`` (maximal removed
    runs).  All copies of a repeated passage go, and all are judged on the
    input.  Null and empty texts give empty ones; rows that occur twice count as two
    texts; texts under ``length`` bytes are kept; an empty table gives an empty one.

    ``block_bytes`` and ``bucket_bytes`` bound what a task holds (a text is
    never split, so one longer than a block has its own); raise both with the corpus.
    """
    if length < 3:
        raise ValueError("length must be at least 3")
    rest = [c for c in docs.columns if c not in (text, "n_bytes", "n_removed", "n_spans")]
    blocks = _write_blocks(docs.select(*map(named, rest), named(text)), text, block_bytes)
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    count = 1 + total * 6 // 10 // bucket_bytes
    state = blocks.withColumn("rounds", F.lit(0)).withColumn(
        "ties", F.lit(None).cast(f"array<struct<{_TIES.replace(' ', ':').replace(',:', ',')}>>"))
    answers = None
    for round_ in range(3):
        found = _sorted_round(state, length, count, round_)
        answers = found if answers is None else answers.union(found)
        ties = answers.groupBy("block").agg(F.collect_list(F.struct("round", "bucket", "tied", "copied")).alias("ties"))
        state = blocks.join(ties.hint("shuffle_hash"), "block", "left").withColumn("rounds", F.lit(round_ + 1))

    kind = blocks.schema["rows"].dataType.elementType
    names = ["row", "text", "n_bytes", "n_removed", "n_spans"]
    types = [kind, T.BinaryType(), T.LongType(), T.LongType(), T.LongType()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, windows in _loaded(batches, length, count):
            gone, offsets = windows.removed(), windows.offsets
            edge = np.zeros(len(gone) + 1, bool)
            edge[offsets] = True
            before = np.concatenate([[False], gone[:-1]])[:len(gone)]
            removed = A.totals(gone, offsets)
            left = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(removed),
                [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(windows.data[~gone])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [row["rows"].values, texts, pa.array(np.diff(offsets)), pa.array(removed),
                 pa.array(A.totals(gone & (~before | edge[:-1]), offsets))], names)

    out = state.select("block", "data", "lengths", "rows", "rounds", "ties").mapInArrow(
        cut, T.StructType(list(map(T.StructField, names, types))))
    return out.select(*[F.col("row").getField(c).alias(c) for c in rest],
                      F.col("text").alias(text), *names[2:])
