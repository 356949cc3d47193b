"""Previous and next rows per key across chunks, against a plain per-key ordering."""

from pyspark.sql import functions as F

from starloom.operators import neighbour_values


def test_neighbours_across_chunks(spark):
    # One hot key spread over many chunks, plus a few small keys and single-row chunks.
    hot = spark.range(0, 2000).select(
        F.lit(1).alias("k"), (F.col("id") % 37).alias("chunk"), F.col("id").alias("pos"),
        (F.col("id") * 7 % 101).alias("v"),
    )
    small = spark.createDataFrame(
        [(2, 5, 1, 10), (2, 5, 2, 11), (2, 9, 1, 12), (3, 1, 1, 13)], "k int, chunk long, pos long, v long"
    )
    df = hot.unionByName(small.select(F.col("k").cast("int"), "chunk", "pos", "v"))
    prev = neighbour_values(df, "k", "chunk", ["chunk", "pos"], ["v"]).collect()
    nxt = neighbour_values(df, "k", "chunk", ["chunk", "pos"], ["v"], direction="next").collect()

    rows = sorted((r["k"], r["chunk"], r["pos"], r["v"]) for r in df.collect())
    want_prev, want_next = {}, {}
    for i, r in enumerate(rows):
        same_prev = i > 0 and rows[i - 1][0] == r[0]
        same_next = i + 1 < len(rows) and rows[i + 1][0] == r[0]
        want_prev[r[:3]] = (rows[i - 1][3] if same_prev else None, not same_prev)
        want_next[r[:3]] = (rows[i + 1][3] if same_next else None, not same_next)
    assert {(r["k"], r["chunk"], r["pos"]): (r["previous_v"], r["is_first"]) for r in prev} == want_prev
    assert {(r["k"], r["chunk"], r["pos"]): (r["next_v"], r["is_last"]) for r in nxt} == want_next
