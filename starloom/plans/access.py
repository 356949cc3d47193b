"""Access roles: grant matrix, column exposure and per-role publication.

A role reads exactly the datasets it is granted; roles do not inherit.
Publication writes, for each role, only its granted datasets into that
role's own location, so storage permissions on those locations enforce the
matrix.  Anyone who can read the warehouse tables themselves bypasses it;
those folders must stay closed to role users.
"""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import require_empty
from starloom.plans.hr_model import (
    DATASET_COLUMNS,
    FORBIDDEN_COLUMNS,
    PUBLISHED_DATASETS,
    SENSITIVE_COLUMNS,
)
from starloom.plans.marts import fact_with_employees, marts, published_datasets
from starloom.plans.warehouse import Warehouse


def distinct_grants(access: DataFrame) -> DataFrame:
    """One row per (role, dataset) grant with its first issue time."""
    return access.groupBy("role", "dataset").agg(F.min("granted_at").alias("first_granted_at"))


def role_access_matrix(access: DataFrame) -> DataFrame:
    """Every (role, published dataset) pair and whether the role may read it."""
    names = F.array(*[F.lit(d) for d in PUBLISHED_DATASETS])
    pairs = access.select("role").distinct().select("role", F.explode(names).alias("dataset"))
    return pairs.join(distinct_grants(access), ["role", "dataset"], "left").select(
        "role", "dataset",
        F.col("first_granted_at").isNotNull().alias("allowed"),
        "first_granted_at",
    )


def role_column_exposure(access: DataFrame) -> DataFrame:
    """Every column a role can read through its grants, and whether it is sensitive."""
    spark = access.sparkSession
    columns = spark.createDataFrame(
        [(d, c) for d, cols in DATASET_COLUMNS.items() for c in cols],
        "dataset string, column_name string",
    )
    grants = access.select("role", "dataset").distinct()
    return (
        grants.join(F.broadcast(columns), "dataset")
        .groupBy("role", "column_name")
        .agg(F.count(F.lit(1)).alias("datasets"))
        .withColumn("sensitive", F.col("column_name").isin(*sorted(SENSITIVE_COLUMNS)))
    )


def _role_group(role: str) -> str:
    """The role's own folder, whatever characters its name has."""
    return f"roles/{quote(role, safe='').replace('.', '%2E')}"


def publish_marts(store, wh: Warehouse, group: str = "marts", views: bool = True) -> DataFrame:
    """Publish the four marts as one new version; returns dataset, row_count.

    The new version replaces the previous one for every reader at once.  With
    ``views``, each mart is also registered as a session view under its name,
    read from the published files, for SQL and BI clients of the session.
    """
    tx = store.begin(group)
    try:
        for name, df in marts(wh).items():
            tx.write(name, df)
    except BaseException:
        tx.abort()
        raise
    pub = tx.commit()
    spark = store.spark
    if views:
        for name in pub.row_counts:
            spark.read.parquet(pub.table_path(name)).createOrReplaceTempView(name)
    rows = [(name, pub.row_counts[name]) for name in marts(wh)]
    names = spark.createDataFrame(rows, "dataset string, row_count long")
    return names


def read_published(store, name: str, group: str = "marts") -> DataFrame:
    """A published dataset, read through its name in the newest publication."""
    return store.read(group, name)


def publish_for_role(store, wh: Warehouse, access: DataFrame) -> list[tuple[str, str, int]]:
    """Write each role's granted datasets to the role's own location.

    Grants are the distinct (role, dataset) pairs of ``access``.  Names
    match exactly, so a grant naming no published dataset (another spelling
    or case) grants nothing and writes nothing.  Each role's datasets form
    one publication that replaces the role's previous one; a role without
    grants, or no longer named at all, gets an empty one.  Everything written
    is searched for secrets first, and any finding leaves all roles as they
    were.  Returns (role, dataset, row_count) per grant written.

    Superseded versions stay on disk until storage removes them:
    ``superseded_folders`` names them.
    """
    named = {(r["role"], r["dataset"]) for r in access.select("role", "dataset").distinct().collect()}
    grants = sorted((r, d) for r, d in named if d in DATASET_COLUMNS)
    roles = sorted({r for r, _ in named} | set(map(unquote, store.groups("roles"))))
    versions = {role: store.begin(_role_group(role)) for role in roles}
    work = store.begin("publication_work")
    try:
        # Most datasets show employees: the large join with them is made once for all roles.
        joined = work.work_table("fact_with_employees", fact_with_employees(wh)) if grants else wh.fact
        datasets = published_datasets(replace(wh, fact=joined))
        written = {role: {} for role in roles}
        for role, dataset in grants:
            written[role][dataset] = versions[role].write(
                dataset, datasets[dataset].select(*DATASET_COLUMNS[dataset]))
        check_publication(written, wh.staging)
    except BaseException:
        for tx in versions.values():
            tx.abort()
        raise
    finally:
        work.abort()
    for tx in versions.values():
        tx.commit()
    return [(role, d, versions[role].row_counts[d]) for role, d in grants]


def superseded_folders(store, role: str) -> list[str]:
    """Folders of the role's earlier publications, which storage rules should close and remove."""
    group = _role_group(role)
    current = store.latest(group)
    return [f"{store.root}/{group}/versions/{v}" for v in store.versions(group)
            if current is None or v != current.version]


def role_publications(store, roles: list[str]) -> dict[str, dict[str, DataFrame]]:
    """The newest publication of each role, as {role: {dataset: frame}}."""
    out = {}
    for role in roles:
        pub = store.latest(_role_group(role))
        if pub is None:
            continue
        out[role] = {d: store.spark.read.parquet(pub.table_path(d)) for d in pub.row_counts}
    return out


def secret_findings(published: dict[str, dict[str, DataFrame]], staging: DataFrame) -> DataFrame:
    """(role, dataset, column_name) where a published dataset exposes a secret.

    A finding is a forbidden column name, or a string column holding a value
    equal to some staged password.  Values are joined with the distinct passwords, so no
    password list is ever collected and a value that every row holds is compared once.
    Only values as long as some password move between tasks, once for all columns of a dataset.
    """
    spark = staging.sparkSession
    passwords = staging.select(F.col("password").alias("value")).filter(F.col("value").isNotNull())
    lengths = F.broadcast(passwords.select(F.length("value").alias("length")).distinct())
    passwords = passwords.distinct()
    findings = []
    for role, datasets in published.items():
        for dataset, df in datasets.items():
            for c in df.columns:
                if c in FORBIDDEN_COLUMNS:
                    findings.append(spark.createDataFrame(
                        [(role, dataset, c)], "role string, dataset string, column_name string"))
            strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
            for low in range(0, len(strings), 60):  # each column is one bit of a number
                bits = {c: F.lit(1 << k).cast("long") for k, c in enumerate(strings[low:low + 60])}
                cells = df.select(F.explode(F.array(*[
                    F.struct(bit.alias("held_by"), F.col(c).alias("value")) for c, bit in bits.items()
                ])).alias("cell")).select("cell.*")
                cells = cells.join(lengths, F.length("value") == F.col("length"), "left_semi")
                hits = cells.groupBy("value").agg(F.bit_or("held_by").alias("held_by")).join(
                    passwords, "value", "left_semi").agg(F.bit_or("held_by").alias("held_by"))
                names = F.array(*[F.when(F.col("held_by").bitwiseAND(bit) != 0, F.lit(c)) for c, bit in bits.items()])
                findings.append(hits.select(F.lit(role).alias("role"), F.lit(dataset).alias("dataset"),
                                            F.explode(names).alias("column_name")).filter("column_name is not null"))
    if not findings:
        return spark.createDataFrame([], "role string, dataset string, column_name string")
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out.distinct()


def check_publication(published, staging: DataFrame) -> DataFrame:
    """Fail when any published dataset exposes a secret; returns the (empty) findings."""
    findings = secret_findings(published, staging).checkpoint()  # searched once, then read by all
    require_empty(findings, "published datasets expose secrets")
    return findings
