"""Set-similarity join of texts on their word n-grams, by chosen paths.

Texts are sets of n-grams; two are linked when the sets' Jaccard similarity
reaches a threshold.  A run splits the corpus recursively: each set picks a few of
its n-grams by a hash that all sets share, and goes to one node for each.  Similar
sets pick a common n-gram with high probability; others rarely meet.  Nodes
above a size, such as those of a widespread boilerplate line, split again by further
picks.  Small nodes are compared by brute force.  Runs with fresh hashes repeat
until a pair at the threshold is found with the wanted recall.  Splitting costs recall,
so texts that lie in a node that split take part in further runs.

Equal sets are first folded into one.  Nodes with the same members are compared
once, and nodes that share most of their members are folded into one.  A pair met in several nodes counts in the first only, so links are counted
without listing pairs.  A node that stays large because its texts are all alike
is compared in tiles of fixed size, spread over tasks: no limit drops a link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import text_arrays as A
from starloom.llm.arrow_maps import add_columns, named
from starloom.operators.components import connected_components

#: Expected picks of a set at each level of a run.
PICKS = (1.5, 2.5, 2.5)


def runs_needed(threshold: float, recall: float, levels: int = len(PICKS)) -> int:
    """Runs after which a pair at ``threshold`` is found with probability ``recall`` if its nodes have ``levels``.

    The pair must share a pick at each level.  It does so least often when one set holds
    the other: they then share ``threshold`` of the larger one's n-grams.
    """
    found = math.prod(1 - math.exp(-picks * threshold) for picks in PICKS[:levels])
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def ngram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, offsets by text): each text's distinct n-grams as 64-bit fingerprints.

    A text of fewer than ``size`` words has its whole run of words as its only n-gram.
    """
    n = len(offsets) - 1
    starts, ends, owner = A.words(data, offsets)
    keys = A.fingerprints(data, starts, ends)
    grams, first = A.shingles(keys, owner, size)
    holder = owner[first]
    counts = np.bincount(owner, minlength=n)
    for short in range(1, size):
        texts = counts == short
        few, first = A.shingles(keys[texts[owner]], owner[texts[owner]], short)
        grams = np.concatenate([grams, few])
        holder = np.concatenate([holder, owner[texts[owner]][first]])
    order = np.lexsort((grams, holder))
    grams, holder = grams[order], holder[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (holder[1:] != holder[:-1])
    return grams[fresh], np.searchsorted(holder[fresh], np.arange(n + 1))


def _set_keys(grams: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A 128-bit key of each set, equal for equal sets."""
    sums = np.zeros((2, len(grams) + 1), np.uint64)
    np.cumsum(A.mix(grams ^ np.uint64(0x5851F42D4C957F2D)), out=sums[0, 1:])
    np.cumsum(A.mix(grams ^ np.uint64(0x14057B7EF767814F)), out=sums[1, 1:])
    keys = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).T
    return [k.tobytes() for k in np.ascontiguousarray(keys)]


def _picks(grams: np.ndarray, offsets: np.ndarray, slots: list[int]) -> pa.Array:
    """For each set, its picked n-grams in each of ``slots``; a slot is a level of a run."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    lists = []
    for slot in slots:
        drawn = A.mix(grams + A.mix(np.uint64([slot + 1])))
        chance = np.minimum(PICKS[slot % len(PICKS)] / np.maximum(sizes, 1), 1.0)
        lists.append(np.flatnonzero(drawn < (chance * (2.0 ** 64 - 2 ** 12)).astype(np.uint64)[owner]))
    at = np.concatenate(lists)
    place = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    order = np.lexsort((place, owner[at]))
    cell = owner[at][order] * len(lists) + place[order]
    inner = np.searchsorted(cell, np.arange(len(sizes) * len(lists) + 1)).astype(np.int32)
    keys = pa.array(grams[at][order].view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(inner), len(lists), dtype=np.int32)),
                                    pa.ListArray.from_arrays(pa.array(inner), keys))


def overlaps(values: np.ndarray, owner: np.ndarray, n: int, common: int = 32) -> np.ndarray:
    """How many values each two of ``n`` sets share (``owner`` says which set holds a value)."""
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order].astype(np.int64)
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    column = np.cumsum(fresh) - 1
    width = np.bincount(column)[column] if len(column) else column
    shared = np.zeros((n, n), np.float32)
    # Values in few sets: count their pairs one by one.
    rare = (width > 1) & (width <= common)
    row, col = owner[rare], column[rare]
    for step in range(1, common):
        same = col[step:] == col[:-step]
        if not same.any():
            break
        pairs = np.bincount(row[:-step][same] * n + row[step:][same], minlength=n * n).reshape(n, n)
        shared += pairs + pairs.T
    # Values in many sets: multiply indicator matrices.
    row, col = owner[width > common], column[width > common]
    if len(col):
        col = np.unique(col, return_inverse=True)[1]
        for low in range(0, int(col.max()) + 1, 2048):
            part = (col >= low) & (col < low + 2048)
            holds = np.zeros((n, 2048), np.float32)
            holds[row[part], col[part] - low] = 1
            shared += holds @ holds.T
    return shared


def _compare(sets: list[np.ndarray], nodes: list[np.ndarray], node: int, copies: np.ndarray,
             side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(texts linked to each set here first, lowest index of its linked group)."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = overlaps(np.concatenate(sets), np.repeat(np.arange(n), sizes.astype(int)), n)
    linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(linked, label, n).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    if linked.any():
        before = [x[x < node] for x in nodes]
        linked &= overlaps(np.concatenate(before), np.repeat(np.arange(n), [len(x) for x in before]), n) == 0
    return (linked * copies).sum(axis=1), label


def _node_sizes(paths: DataFrame) -> DataFrame:
    """Nodes in which texts meet: how many, and a fingerprint of who."""
    return paths.groupBy("node", "parent").agg(
        F.count("*").alias("members"), F.expr("bit_xor(xxhash64(set_key))").alias("who")
    ).filter("members > 1").checkpoint()


def _pack(grams: np.ndarray) -> bytes:
    """The upper 48 bits of each fingerprint: two texts of 20,000 words share one by chance once in 700,000 pairs."""
    return grams.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    grams = np.zeros((len(packed) // 6, 8), np.uint8)
    grams[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return grams.view(np.uint64).ravel()


def _slots(first: int, runs: int) -> list[int]:
    """The slots besides those of the first level of the ``first`` runs."""
    return [run * len(PICKS) + level for run in range(runs) for level in range(len(PICKS)) if level or run >= first]


def _leaves(sets: DataFrame, further: Callable[[], DataFrame], first: int, runs: int, limit: int) -> DataFrame:
    """(set_key, node): the nodes in which sets meet.

    A node above ``limit`` splits, unless that would not part its texts: when two of
    them share a next pick as often as sets do that agree in half of their n-grams.  All
    sets take part in the ``first`` runs, with their own ``picks``; those in a node that
    split take part in all ``runs``.  ``further`` gives the picks of all other slots.
    """
    def split(parents: DataFrame, picks: Column) -> DataFrame:
        return parents.withColumn("pick", F.explode(picks)).select(
            "set_key", "run", F.col("node").alias("parent"), F.xxhash64("node", "run", "pick").alias("node"))

    def start(sets: DataFrame, low: int, high: int, picks: Column) -> DataFrame:
        return split(sets.select("set_key", F.explode(F.sequence(F.lit(low), F.lit(high - 1))).alias("run"),
                                 F.lit(0).cast("bigint").alias("node"), "picks"), picks)

    def slot(level: int) -> Column:
        earlier = F.least(F.col("run") + (1 if level else 0), F.lit(first))  # slots that ``further`` leaves out
        return F.col("picks")[F.col("run") * len(PICKS) + level - earlier]

    def descend(paths: DataFrame, picks: DataFrame | None) -> tuple[DataFrame | None, DataFrame | None]:
        """Split the nodes of ``paths`` down to the leaves; (picks, sets in nodes that split)."""
        crowded, sizes = None, _node_sizes(paths)
        done.append(paths.select("set_key", "node").join(sizes.filter(F.col("members") <= limit), "node"))
        for level in range(1, len(PICKS) + 1):
            large = sizes.filter(F.col("members") > limit)
            if large.isEmpty():
                break
            held = paths.select("set_key", "run", "node").join(large.drop("parent"), "node")
            if level == len(PICKS):
                done.append(held)
                break
            held = held.checkpoint()
            if picks is None:
                picks = further().join(held.select("set_key").distinct(), "set_key").checkpoint()
            sizes = _node_sizes(split(held.join(picks, "set_key"), slot(level)))
            met = sizes.groupBy(F.col("parent").alias("node")).agg(
                F.sum(F.col("members") * (F.col("members") - 1.0)).alias("met"))
            alike = large.join(met, "node").filter(
                F.col("met") > PICKS[level] / 2 * F.col("members") * (F.col("members") - 1.0)).select("node").checkpoint()
            done.append(held.join(alike, "node"))
            parted = held.join(alike, "node", "left_anti").select("set_key", "run", "node")
            if crowded is None:
                crowded = parted.select("set_key").distinct()
            sizes = sizes.join(alike.withColumnRenamed("node", "parent"), "parent", "left_anti").checkpoint()
            paths = split(parted.join(picks, "set_key"), slot(level)).checkpoint()
            done.append(paths.select("set_key", "node").join(sizes.filter(F.col("members") <= limit), "node"))
        return picks, crowded

    done: list[DataFrame] = []
    picks, crowded = descend(start(sets, 0, first, F.col("picks")[F.col("run")]), None)
    if crowded is not None and runs > first:
        descend(start(picks.join(crowded, "set_key"), first, runs, slot(0)), picks)
    columns = ["set_key", "node", "members", "who"]
    leaves = done[0].select(columns)
    for more in done[1:]:
        leaves = leaves.union(more.select(columns))
    # The union has the tasks of all its parts; as many as a single part has will do.
    _free_shuffles(sets)
    leaves = leaves.coalesce(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    first = leaves.groupBy("members", "who").agg(F.min("node").alias("node")).select("node")
    return leaves.join(first, "node").select("set_key", "node").distinct().checkpoint()


def _folded(leaves: DataFrame) -> DataFrame:
    """(set_key, node, members): nodes with much the same texts are folded into one.

    Near copies meet in many nodes, each of which lacks a few of them.  Every set names
    its largest node, and a node moves into the one that most of its sets name.  All its sets move
    together, so no pair is lost, and each is sent to one comparison instead of many.
    """
    def sized(nodes: DataFrame) -> DataFrame:
        return nodes.join(nodes.groupBy("node").agg(F.count("*").alias("members")), "node")

    largest = sized(leaves).groupBy("set_key").agg(F.max_by("node", F.struct("members", "node")).alias("home"))
    votes = leaves.join(largest, "set_key").groupBy("node", "home").agg(F.count("*").alias("votes"))
    homes = votes.groupBy("node").agg(F.max_by("home", F.struct("votes", "home")).alias("home"),
                                      F.max("votes").alias("most"), F.sum("votes").alias("all"))
    homes = homes.select("node", F.when(F.col("most") * 2 >= F.col("all"), F.col("home")).otherwise(F.col("node")).alias("home"))
    return sized(leaves.join(homes, "node").select("set_key", F.col("home").alias("node")).distinct().checkpoint())


def _free_shuffles(df: DataFrame) -> None:
    """Let executors delete the shuffle files of finished steps: they do once the driver's JVM drops the plans."""
    df.sparkSession.sparkContext._jvm.System.gc()


def link_similar_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8,
                       words: int = 5, recall: float = 0.9999, limit: int = 2000, tile: int = 1500) -> DataFrame:
    """(``id``, ``class_id``, ``n_links``, ``n_copies``) of every row of ``docs``.

    ``class_id`` is the smallest id among the texts connected by links;
    ``n_links`` the number of other rows whose similarity reaches
    ``threshold``; ``n_copies`` those of them with the very same n-grams.  A text
    without words has no links and is its own class.  Null ids are allowed, but
    classes made of them alone have a null id.  Repeated rows count as copies.
    An empty table gives an empty one.
    """
    first, runs = runs_needed(threshold, recall, 1), runs_needed(threshold, recall)

    def profiled(slots: list[int]) -> DataFrame:
        def profile(column: pa.Array) -> list[pa.Array]:
            data, offsets = A.text_bytes(column)
            keys, picks = [], []
            for low, high in A.spans_of_texts(offsets, 1 << 20):
                grams, edges = ngram_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], words)
                keys += _set_keys(grams, edges)
                picks.append(_picks(grams, edges, slots))
            empty = bytes(16)
            return [pa.array([None if k == empty else k for k in keys], pa.binary()), pa.concat_arrays(picks)]

        return add_columns(rows, ["text"], profile, "set_key binary, picks array<array<bigint>>", drop=("text",))

    def further() -> DataFrame:
        return profiled(_slots(first, runs)).filter("set_key is not null").groupBy("set_key").agg(
            F.first("picks").alias("picks"))

    rows = docs.select(named(id).alias("id"), named(text).alias("text"), F.xxhash64(named(text)).alias("check"))
    profiles = profiled([run * len(PICKS) for run in range(first)]).checkpoint()
    sets = profiles.filter("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("id", "check")).alias("first"), F.count("*").alias("copies"), F.first("picks").alias("picks"))
    sets = sets.select("set_key", "first.id", "first.check", "copies", "picks").checkpoint()
    members = _folded(_leaves(sets, further, first, runs, limit)).groupBy("set_key").agg(
        F.collect_list(F.struct("node", "members")).alias("nodes"))
    members = members.join(sets.select("set_key", "id", "check", "copies"), "set_key").checkpoint()
    _free_shuffles(members)
    bins = 1 + members.select(F.sum(F.size("nodes"))).first()[0] // tile if not members.isEmpty() else 1

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = A.text_bytes(batch.column("text"))
            wanted = batch.column("set_key").to_pylist()
            nodes, copies = batch.column("nodes").to_pylist(), batch.column("copies").to_pylist()
            for low, high in A.spans_of_texts(offsets, 1 << 18):
                grams, edges = ngram_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], words)
                out = []
                for k, key in enumerate(_set_keys(grams, edges)):
                    if key != wanted[low + k]:  # another text under the same id
                        continue
                    packed = _pack(grams[edges[k]:edges[k + 1]])
                    every = np.array([x["node"] for x in nodes[low + k]], np.int64).tobytes()
                    for place in nodes[low + k]:
                        sides = -(-place["members"] // tile)
                        own = int.from_bytes(key[:4], "little") % sides
                        for other in range(sides):
                            a, b = min(own, other), max(own, other)
                            bin_ = f"{place['node'] % bins}" if sides == 1 else f"{place['node']} {a} {b}"
                            out.append((bin_, place["node"], own > a, key, copies[low + k], every, packed))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (
                            pa.string(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.binary(), pa.binary()))],
                        ["bin", "node", "side", "set_key", "copies", "nodes", "grams"])

    def compare(table: pa.Table) -> pa.Table:
        out = []
        node = table.column("node").to_numpy()
        order = np.argsort(node, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            part = table.take(pa.array(group)).combine_chunks()
            keys, once = np.unique(np.array(part.column("set_key").to_pylist(), object), return_index=True)
            part = part.take(pa.array(once))
            sets_ = [_unpack(x.as_py()) for x in part.column("grams")]
            nodes = [np.frombuffer(x.as_py(), np.int64) for x in part.column("nodes")]
            links, label = _compare(sets_, nodes, int(node[group[0]]), part.column("copies").to_numpy(),
                                    part.column("side").to_numpy(), threshold)
            out += [(keys[i], keys[label[i]], int(links[i])) for i in range(len(keys)) if label[i] != i or links[i]
                    or (label == i).sum() > 1]
        return pa.table([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.binary(), pa.binary(), pa.int64()))],
                        ["id", "token", "links"])

    texts = rows.join(members.withColumnRenamed("id", "first"), "check").filter(F.col("id").eqNullSafe(F.col("first")))
    found = texts.select("text", "set_key", "copies", "nodes").mapInArrow(
        deliver, "bin string, node bigint, side boolean, set_key binary, copies bigint, nodes binary, grams binary"
    ).groupBy("bin").applyInArrow(compare, "id binary, token binary, links bigint").checkpoint()

    _free_shuffles(found)
    groups = connected_components(found.select("id", "token").union(found.select("token", "token")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = groups.join(links, "id", "left").withColumnRenamed("id", "set_key")
    placed = sets.select("set_key", "id", "copies").join(classes, "set_key", "left").withColumn(
        "label", F.coalesce("label", "set_key"))
    lowest = placed.groupBy("label").agg(F.min("id").alias("class_id"))
    placed = placed.join(lowest, "label").select("set_key", "class_id", "copies", "links")
    alone = F.col("set_key").isNull()
    return profiles.select("id", "set_key").join(placed, "set_key", "left").select(
        F.col("id").alias(id), F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies"))
