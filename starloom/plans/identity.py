"""Linking employee ids that belong to one person.

Ids are linked when any of their rows share a non-empty SSN or e-mail
address; people are the connected components of these links.  Components
are found by iterated minimum-label propagation over the (id, identifier)
edges, with a pointer-jumping step that roughly halves the remaining
distance each round.  Each round is a pair of joins and aggregations, and
its result is checkpointed to the shared checkpoint folder, so the lineage
stays short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.plans.warehouse import clean_extract
from starloom.sources.staging import as_staging


def identity_edges(staging: DataFrame) -> DataFrame:
    """(id, token) for every identifier held by two or more ids."""
    clean = clean_extract(as_staging(staging)).filter(
        F.col("emp_id").isNotNull() & F.col("c_emp_id").isNotNull()
    )
    tokens = clean.select(
        F.col("c_emp_id").alias("id"),
        F.explode(
            F.array(
                F.when(F.col("c_ssn") != "", F.concat(F.lit("s:"), F.col("c_ssn"))),
                F.when(F.col("c_email") != "", F.concat(F.lit("e:"), F.col("c_email"))),
            )
        ).alias("token"),
    ).filter(F.col("token").isNotNull()).distinct()
    shared = (
        tokens.groupBy("token")
        .agg(F.count(F.lit(1)).alias("ids"))
        .filter(F.col("ids") >= 2)
        .select("token")
    )
    return tokens.join(shared, "token")


def employee_identity_clusters(staging: DataFrame) -> DataFrame:
    """Ids in components of two or more ids: emp_id, cluster_id, cluster_size."""
    labels = connected_components(identity_edges(staging))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .filter(F.col("cluster_size") >= 2)
        .select(
            F.col("id").cast("int").alias("emp_id"),
            F.col("label").cast("int").alias("cluster_id"),
            "cluster_size",
        )
    )
