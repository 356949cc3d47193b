"""Estimates within their stated error, models beating a baseline, role exposure."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import marts as M
from starloom.plans import queries as Q
from starloom.plans.context import warehouse_for
from starloom.plans.hr_model import DATASET_COLUMNS


@pytest.fixture(scope="module")
def wh(spark, sf_mid):
    return warehouse_for(spark, sf_mid)


def test_distinct_employee_estimates(spark, sf_mid, wh):
    exact = {r["state"]: r["employees"] for r in M.distinct_employees_by_state(wh).collect()}
    est = {r["state"]: r["employees_estimate"]
           for r in Q.approx_distinct_employees_by_state(spark, sf_mid).collect()}
    assert est.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= (2 if n < 40 else 0.05 * n)


def test_staging_cardinality_estimates(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/hr_raw.parquet")
    from starloom.plans.warehouse import clean_extract

    c = clean_extract(raw)
    exact = c.agg(
        F.count_distinct("c_emp_id").alias("emp_id"),
        F.count_distinct(F.when(F.col("c_ssn") != "", F.col("c_ssn"))).alias("ssn"),
        F.count_distinct(F.when(F.col("c_email") != "", F.col("c_email"))).alias("email"),
    ).collect()[0].asDict()
    for r in Q.approx_staging_cardinality(spark, sf_mid).collect():
        assert abs(r["estimate"] - exact[r["measure"]]) <= 0.02 * exact[r["measure"]]


def test_salary_quantiles_within_rank_error(spark, sf_mid, wh):
    salaries = {}
    for r in M.fact_rows(wh).select("state", "salary").collect():
        salaries.setdefault(r["state"], []).append(float(r["salary"]))
    for r in Q.approx_salary_quantiles_by_state(spark, sf_mid).collect():
        xs = sorted(salaries[r["state"]])
        n = len(xs)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = r[name]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert v in xs
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_equal_count_bands_cover_the_fact(spark, sf_mid, wh):
    bands = Q.equal_count_salary_bands(spark, sf_mid).orderBy("band").collect()
    total = wh.rows["fact_hr"]
    assert [b["band"] for b in bands] == [1, 2, 3, 4, 5]
    assert sum(b["rows"] for b in bands) == total
    for a, b in zip(bands, bands[1:]):
        assert a["upper"] < b["lower"]
    for b in bands:
        assert abs(b["rows"] - total / 5) <= 0.01 * total


def test_top_cities_cover_heavy_hitters(spark, sf_mid, wh):
    counts = {(r["city"], r["state"]): r["n"] for r in
              M.fact_rows(wh).groupBy("city", "state").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {(r["city"], r["state"]): r["rows_estimate"] for r in Q.approx_top_cities(spark, sf_mid).collect()}
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.001 * total


def test_salary_prediction_beats_state_median(spark, sf_mid, wh):
    pred = Q.salary_prediction(spark, sf_mid)
    facts = M.fact_rows(wh).select("fact_key", "state", "salary", "age_years", "tenure_years")
    rows = pred.join(facts, "fact_key").collect()
    assert len(rows) == wh.rows["fact_hr"]
    assert all(r["predicted_salary"] is not None and r["predicted_salary"] > 0 for r in rows)
    train = {}
    for r in rows:
        if not r["held_out"]:
            train.setdefault(r["state"], []).append(float(r["salary"]))
    median = {s: sorted(v)[len(v) // 2] for s, v in train.items()}
    test = [r for r in rows if r["held_out"] and r["age_years"] is not None
            and r["tenure_years"] is not None]
    model_mae = sum(abs(r["predicted_salary"] - float(r["salary"])) for r in test) / len(test)
    base_mae = sum(abs(median.get(r["state"], 0.0) - float(r["salary"])) for r in test) / len(test)
    assert model_mae <= 0.9 * base_mae


def test_role_exposure_follows_grants(spark, sf_mid):
    exposure = {(r["role"], r["column_name"]) for r in Q.role_column_exposure(spark, sf_mid).collect()}
    assert ("director", "ssn") in exposure
    assert ("hr", "ssn") not in exposure and ("hr", "ssn_masked") in exposure
    employee = {c for r, c in exposure if r == "employee"}
    assert employee == set(DATASET_COLUMNS["role_view_employee"])


def test_publication_writes_only_granted_datasets(spark, sf_mid):
    published = Q.publish_for_role(spark, sf_mid).collect()
    grants = {(r["role"], r["dataset"]) for r in
              spark.read.parquet(f"{sf_mid}/hr_access.parquet").select("role", "dataset").distinct().collect()}
    assert {(r["role"], r["dataset"]) for r in published} == grants
    assert Q.secret_columns_check(spark, sf_mid).count() == 0


def test_salary_outliers_flag_far_salaries(spark, sf_mid, wh):
    rows = Q.salary_outliers(spark, sf_mid).collect()
    assert len(rows) == wh.rows["fact_hr"]
    assert len({r["fact_key"] for r in rows}) == len(rows)
    for r in rows:
        assert r["is_outlier"] == (abs(r["robust_z"]) > 5.0)
    flagged = [r for r in rows if r["is_outlier"]]
    assert flagged
    # Salaries far above every band's usual range are among the flagged rows.
    top = max(rows, key=lambda r: r["salary"])
    assert top["is_outlier"]


def test_mart_counts_sum_to_the_fact(wh):
    n = wh.rows["fact_hr"]
    assert sum(r["headcount"] for r in M.mart_salary_by_state(wh).collect()) == n
    assert sum(r["hires"] for r in M.mart_hires_by_quarter(wh).collect()) == n
    assert sum(r["headcount"] for r in M.mart_band_by_gender(wh).collect()) == n
    assert sum(r["headcount"] for r in M.headcount_by_age_band_gender(wh).collect()) == n
    assert sum(r["headcount"] for r in M.payroll_by_region(wh).collect()) == n


def test_misspelled_grant_grants_nothing(spark, sf_mid, wh):
    import datetime as dt
    import uuid

    from starloom.plans import access as A
    from starloom.session import shared_dir
    from starloom.sources.store import DatasetStore

    at = dt.datetime(2026, 6, 30, 9, 0)
    # Made-up grants: one exact name, one with the wrong case.
    grants = spark.createDataFrame(
        [("hr", "role_view_hr", at), ("hr", "Mart_Employee_Flat", at)],
        "role string, dataset string, granted_at timestamp_ntz",
    )
    store = DatasetStore(spark, f"{shared_dir(spark)}/grants-{uuid.uuid4().hex[:8]}")
    written = A.publish_for_role(store, wh, grants)
    assert [(r, d) for r, d, _ in written] == [("hr", "role_view_hr")]
    assert set(store.latest("roles/hr").row_counts) == {"role_view_hr"}


@pytest.fixture
def small_build(spark):
    """A warehouse over made-up rows, in a store of its own."""
    import uuid

    from starloom.plans.warehouse import write_warehouse
    from starloom.session import shared_dir
    from starloom.sources.store import DatasetStore
    from rows import edge_rows, staging_frame

    store = DatasetStore(spark, f"{shared_dir(spark)}/roles-{uuid.uuid4().hex[:8]}")
    return store, write_warehouse(store, staging_frame(spark, edge_rows()))


def grants_of(spark, pairs):
    return spark.createDataFrame(pairs, "role string, dataset string")


def test_revoked_grants_leave_nothing_readable(spark, small_build):
    from starloom.plans import access as A

    store, wh = small_build
    A.publish_for_role(store, wh, grants_of(spark, [
        ("hr", "role_view_hr"), ("hr", "mart_salary_by_state"), ("director", "role_view_director")]))
    first = store.latest("roles/hr")
    written = A.publish_for_role(store, wh, grants_of(spark, [("hr", "mart_salary_by_state")]))
    assert [(r, d) for r, d, _ in written] == [("hr", "mart_salary_by_state")]
    assert set(store.latest("roles/hr").row_counts) == {"mart_salary_by_state"}
    assert store.latest("roles/director").row_counts == {}
    assert A.superseded_folders(store, "hr") == [first.path]


def test_a_secret_stops_the_publication_of_every_role(spark, small_build):
    from dataclasses import replace

    from starloom.operators import QualityError
    from starloom.plans import access as A

    store, wh = small_build
    # A made-up password that equals a published name.
    leaking = replace(wh, staging=wh.staging.withColumn("password", F.lit("Springfield")))
    with pytest.raises(QualityError):
        A.publish_for_role(store, leaking, grants_of(spark, [
            ("employee", "mart_salary_by_state"), ("director", "role_view_director")]))
    assert store.latest("roles/director") is None and store.latest("roles/employee") is None


def test_datasets_of_all_roles_share_one_join_with_the_employees(spark, small_build):
    from dataclasses import replace

    from starloom.operators import same_rows
    from starloom.plans import access as A
    from starloom.plans import marts as M

    store, wh = small_build
    names = ["role_view_director", "role_view_hr", "role_view_employee", "mart_employee_flat"]
    A.publish_for_role(store, wh, grants_of(spark, [("director", n) for n in names]))
    for name in names:
        assert same_rows(store.read("roles/director", name), M.published_datasets(wh)[name])
    assert store.versions("publication_work") == []
    joined = replace(wh, fact=M.fact_with_employees(wh).checkpoint())
    for name in names:
        assert not [f for f in M.published_datasets(joined)[name].inputFiles() if "dim_employee" in f]


def test_looking_up_locations_leaves_the_fact_in_place(spark, small_build):
    from starloom.plans import marts as M

    _, wh = small_build
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")  # every dimension fits, their joins' estimates do not
    try:
        for view in (M.role_view_hr, M.role_view_employee, M.fact_rows):
            assert "hashpartitioning(location_key" not in view(wh)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_secrets_are_searched_once_in_all_columns(spark):
    from starloom.operators import QualityError
    from starloom.plans import access as A

    # Made-up passwords; one equals a value of the second column, another has the length of a name.
    staging = spark.createDataFrame([("made-up-1",), ("Oslo",), (None,)], "password string")
    published = spark.createDataFrame([("Anna", "Oslo", 1), (None, "Bergen", 2)], "name string, city string, n int")
    assert [tuple(r) for r in A.secret_findings({"hr": {"d": published}}, staging).collect()] == [("hr", "d", "city")]
    with pytest.raises(QualityError):
        A.check_publication({"hr": {"d": published}}, staging)
    clean = A.check_publication({"hr": {"d": published.select("name")}}, staging)
    assert clean.count() == 0 and "Join" not in clean._jdf.queryExecution().optimizedPlan().toString()
