"""Identity clusters against union-find; key stability across partitionings."""

from dataclasses import replace
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from rows import edge_rows, row, staging_frame
from starloom.operators import assign_surrogate_keys, extend_surrogate_keys, key_numbers, same_rows
from starloom.plans import checks
from starloom.plans import queries as Q
from starloom.plans import warehouse as W
from starloom.plans.staging_reports import employee_merge_report


def test_identity_clusters_match_union_find(spark, sf_mid):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT emp_id, ssn, email FROM read_parquet('{sf_mid}/hr_raw.parquet') WHERE emp_id IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = defaultdict(set)
    for emp_id, ssn, email in rows:
        t = emp_id.strip(" ")
        if not t.lstrip("+-").isdigit():
            continue
        i = int(t)
        if ssn is not None and ssn.strip(" "):
            holders["s:" + ssn.strip(" ")].add(i)
        if email is not None and email.strip(" "):
            holders["e:" + email.strip(" ").lower()].add(i)
    for ids in holders.values():
        if len(ids) > 1:
            first, *rest = sorted(ids)
            for other in rest:
                parent[find(other)] = find(first)
    members = defaultdict(set)
    for x in list(parent):
        members[find(x)].add(x)
    want = {}
    for group in members.values():
        if len(group) >= 2:
            for x in group:
                want[x] = (min(group), len(group))
    got = {r["emp_id"]: (r["cluster_id"], r["cluster_size"])
           for r in Q.employee_identity_clusters(spark, sf_mid).collect()}
    assert got == want


def test_keys_do_not_depend_on_partitioning(spark):
    # (id % 700, id % 13) is unique for ids below 9100, so every row has its own identity.
    base = spark.range(0, 5000).select(
        (F.col("id") % 700).alias("a"), (F.col("id") % 13).cast("string").alias("b")
    )
    one = assign_surrogate_keys(base.repartition(1), "k", ["a", "b"], buckets=4)
    many = assign_surrogate_keys(base.repartition(7), "k", ["a", "b"], buckets=16)
    left = {(r["a"], r["b"]): r["k"] for r in one.collect()}
    right = {(r["a"], r["b"]): r["k"] for r in many.collect()}
    assert sorted(left.values()) == list(range(1, 5001))
    assert left == right


def test_many_copies_of_one_row_get_the_same_keys_either_way(spark):
    # A third of the rows are copies of one row; the rest are distinct.
    hot = spark.range(0, 3000).select(F.lit(7).alias("a"), F.lit("x").alias("b"))
    rest = spark.range(0, 6000).select((F.col("id") + 100).alias("a"), F.lit("y").alias("b"))
    base = hot.unionByName(rest).repartition(5)
    plain = assign_surrogate_keys(base, "k", ["a", "b"], buckets=8)
    split = assign_surrogate_keys(base, "k", ["a", "b"], buckets=8, repeated=True, chunk_rows=500)
    left = sorted((r["k"], r["a"], r["b"]) for r in plain.collect())
    right = sorted((r["k"], r["a"], r["b"]) for r in split.collect())
    assert [r[0] for r in left] == list(range(1, 9001))
    assert left == right


def test_rows_with_few_copies_are_moved_once(spark):
    base = spark.range(0, 3000).select((F.col("id") % 900).alias("a"), F.col("id").cast("string").alias("b"))
    keyed = assign_surrogate_keys(base, "k", ["a", "b"], buckets=8, repeated=True)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted(r.k for r in keyed.select("k").collect()) == list(range(1, 3001))


def test_members_that_a_load_lacks_keep_their_keys(spark):
    current = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, None, "x"), (4, "c", "x")], "k long, n string, v string")
    new = spark.createDataFrame([("a", "y"), ("d", "y")], "n string, v string")
    for few in (100, 0):
        got = extend_surrogate_keys(current, new, "k", ["n"], few=few)
        assert sorted(tuple(r) for r in got.collect()) == [
            (1, "a", "y"), (2, "b", "x"), (3, None, "x"), (4, "c", "x"), (5, "d", "y")]
    whole = extend_surrogate_keys(current.filter("k = 1"), new, "k", ["n"])
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and "LeftSemi" not in plan  # no member is absent, so none is looked for again


def test_merge_report_compares_digests_of_rows(spark):
    # Made-up employees: one row three times, once with another password.
    staging = staging_frame(spark, [row(1, {}), row(1, {}), row(1, {"password": "made-up-other"}), row(2, {})])
    report = employee_merge_report(staging, W.build_warehouse(spark, staging))
    assert [(r.emp_id, r.staged_rows, r.distinct_rows) for r in report.collect()] == [(1, 3, 2)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "user_name" in line]


def test_same_rows_counts_copies_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "n int, s string")
    assert same_rows(a, a.repartition(3))
    for other in ([(1, None), (2, "x"), (2, "x")], [(1, None), (2, "x")], [(1, None), (1, ""), (2, "x")]):
        assert not same_rows(a, spark.createDataFrame(other, a.schema)) and not same_rows(
            spark.createDataFrame(other, a.schema), a)


def test_columns_that_are_not_returned_still_decide_the_keys(spark):
    base = spark.range(0, 3000).select(F.col("id").alias("a"), F.col("id").cast("string").alias("b"))
    for options in ({}, {"repeated": True, "chunk_rows": 50}):
        whole = assign_surrogate_keys(base, "k", ["b", "a"], buckets=8)
        short = assign_surrogate_keys(base, "k", ["b", "a"], buckets=8, columns=["a"], **options)
        assert short.columns == ["k", "a"]
        assert same_rows(whole.select("k", "a"), short)


def test_numbering_employees_moves_their_ids_only(spark):
    employees = W.dim_employee(W.load_extract(staging_frame(spark, edge_rows())))
    numbering = employees._jdf.queryExecution().optimizedPlan().toString().partition("Window")[2]
    assert "emp_id" in numbering and "lower(" not in numbering  # only the e-mail address is lower-cased


def test_comparing_builds_moves_no_rows(spark):
    from starloom.plans.queries import _dealt_anew

    staging = staging_frame(spark, edge_rows())
    anew = _dealt_anew(staging)
    assert same_rows(staging, anew) and anew.rdd.getNumPartitions() == 2 * staging.rdd.getNumPartitions()
    assert "Repartition" not in anew._jdf.queryExecution().optimizedPlan().toString()


def test_key_numbers(spark):
    keys = spark.createDataFrame([(1,), (2,), (2,), (40000,), (None,)], "k long")
    assert tuple(key_numbers(keys, "k").first()) == (5, 1, 40000, 3)
    assert tuple(key_numbers(keys.limit(0), "k").first()) == (0, None, None, 0)


def test_gapless_keys_are_checked_without_joins_and_faults_still_found(spark):
    wh = W.build_warehouse(spark, staging_frame(spark, edge_rows()))
    gapless = checks.gapless_keys(wh)
    assert gapless["fact_hr"] == wh.fact.count() and len(gapless) == 9
    assert checks.unique_key_violations(wh, gapless).count() == checks.foreign_key_violations(wh, gapless).count() == 0
    orphan = wh.fact.limit(1).withColumn("employee_key", F.lit(99999).cast("long"))
    faulty = replace(wh, fact=wh.fact.union(orphan))  # a repeated fact key, and an employee that does not exist
    gapless = checks.gapless_keys(faulty)
    assert "fact_hr" not in gapless and checks.unique_key_violations(faulty, gapless).count() == 1
    assert [r.reference for r in checks.foreign_key_violations(faulty, gapless).collect()] == ["fact_hr.employee_key"]
