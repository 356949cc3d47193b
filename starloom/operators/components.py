"""Connected components of a graph given by shared tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, label): ``label`` is the smallest id of the component that ``id`` lies in.

    ``edges`` has (id, token); ids that share a token are linked.  Each round
    spreads the smallest label over the tokens and then jumps to the label's own
    label, which roughly halves the remaining distance.  Labels only ever fall,
    so the rounds end by themselves.  Each round is checkpointed: the lineage
    stays short, and a lost executor repeats one round at most.
    """
    edges = edges.select("id", "token").distinct().checkpoint()
    labels = edges.groupBy("id").agg(F.min("id").alias("label"))
    changed = True
    while changed:
        tokens = edges.join(labels, "id").groupBy("token").agg(F.min("label").alias("lowest"))
        spread = edges.join(tokens, "token").groupBy("id").agg(F.min("lowest").alias("label"))
        onward = spread.select(F.col("id").alias("label"), F.col("label").alias("further"))
        jumped = spread.join(onward, "label", "left").select(
            "id", F.least("label", F.coalesce("further", "label")).alias("label"))
        old = labels.withColumnRenamed("label", "old")
        moved = jumped.join(old, "id").withColumn("moved", F.col("label") != F.col("old")).checkpoint()
        changed = not moved.filter("moved").isEmpty()
        labels = moved.select("id", "label")
    return labels
