"""The warehouse load on hand-built edge rows: band gaps, NULLs, merged ids."""

import decimal
import uuid

import pytest
from pyspark.sql import functions as F

from rows import edge_rows, row, staging_frame
from starloom.operators import QualityError
from starloom.plans import marts as M
from starloom.plans import warehouse as W
from starloom.session import shared_dir
from starloom.sources.store import DatasetStore


@pytest.fixture(scope="module")
def store(spark):
    root = f"{shared_dir(spark)}/edges-{uuid.uuid4().hex[:8]}"
    return DatasetStore(spark, root)


@pytest.fixture(scope="module")
def wh(spark, store):
    return W.write_warehouse(store, staging_frame(spark, edge_rows()))


def test_layer_counts(wh):
    counts = dict(W.layer_counts(wh))
    assert counts["staging"] == 23
    assert counts["fact_hr"] == 13
    assert counts["dim_employee"] == 21
    assert counts["dim_state"] == 2
    assert counts["dim_location"] == 2
    assert counts["dim_date"] == 3
    assert (counts["dim_country"], counts["dim_gender"]) == (1, 3)
    assert (counts["dim_age_band"], counts["dim_salary_band"]) == (6, 5)


def test_reject_reasons(wh):
    reasons = {int(r["emp_id"]) if r["emp_id"] else None: r["reason"] for r in wh.rejects.collect()}
    assert reasons == {
        6: "unknown_gender", 8: "no_age_band", 10: "no_age_band", 12: "no_salary_band",
        14: "no_salary_band", 15: "missing_required", None: "missing_required",
        21: "missing_required", 22: "no_city", 23: "no_state",
    }


def test_payroll_and_state_stats(wh):
    total = wh.fact.agg(F.sum("salary")).collect()[0][0]
    assert total == decimal.Decimal("630001.00")
    il = M.mart_salary_by_state(wh).filter("state = 'IL'").collect()[0]
    assert il["headcount"] == 12
    assert il["avg_salary"] == decimal.Decimal("48333.42")
    assert il["total_payroll"] == decimal.Decimal("580001.00")


def test_cleaned_values_and_masks(wh):
    hr = {r["fact_key"]: r for r in M.role_view_hr(wh).collect()}
    flat = {r["fact_key"]: r for r in M.mart_employee_flat(wh).collect()}
    first = next(r for r in flat.values() if r["emp_id"] == 1)
    h = hr[first["fact_key"]]
    assert h["email"] == "ana@example.com"
    assert h["last_hike_pct"] == decimal.Decimal("21.00")
    assert h["ssn_masked"] == "900***"
    nineteen = next(r for r in flat.values() if r["emp_id"] == 19)
    assert nineteen["full_name"] is None
    assert hr[nineteen["fact_key"]]["ssn_masked"] is None
    twenty = next(r for r in flat.values() if r["emp_id"] == 20)
    assert (twenty["weight_kg"], twenty["tenure_years"], twenty["last_hike_pct"]) == (None,) * 3


def test_merged_employee(wh):
    emp = wh.dims.employee.filter("emp_id = 17").collect()
    assert len(emp) == 1
    assert (emp[0]["first_name"], emp[0]["last_name"]) == ("Bia", "Abreu")
    assert emp[0]["last_hike_pct"] == decimal.Decimal("9.00")
    assert wh.fact.filter("emp_id = 17").count() == 2


def test_genders_and_bands(wh):
    facts = {r["emp_id"]: r for r in M.fact_rows(wh).collect()}
    assert facts[2]["gender_code"] == "M" and facts[2]["state"] == "IL"
    assert facts[4]["gender_code"] == "U" and facts[5]["gender_code"] == "U"
    assert facts[7]["age_band"] == "Até 25 anos"
    assert facts[9]["age_band"] == "26 a 35 anos"
    assert facts[11]["salary_band"] == "Até 40k"
    assert facts[13]["salary_band"] == "40k a 70k"
    assert facts[3]["state"] == "MO" and facts[3]["city"] == "Springfield"


def test_hire_date_calendar(wh):
    d = wh.dims.date.filter("full_date = DATE'2024-01-07'").collect()[0]
    assert (d["iso_weekday"], d["is_weekend"], d["quarter"], d["half"]) == (7, True, 1, 1)
    assert (d["weekday_name"], d["month_name"]) == ("Sunday", "January")


def test_keys_are_gapless(wh):
    for name, key in [("dim_employee", "employee_key"), ("dim_date", "date_key"),
                      ("dim_location", "location_key"), ("dim_state", "state_key"),
                      ("fact_hr", "fact_key")]:
        keys = sorted(r[0] for r in wh.table(name).select(key).collect())
        assert keys == list(range(1, len(keys) + 1)), name


def test_seed_keys_follow_list_order(wh):
    assert [tuple(r) for r in wh.dims.gender.orderBy("gender_key").collect()] == [
        (1, "M", "Masculino"), (2, "F", "Feminino"), (3, "U", "Não informado")
    ]


def test_staging_equals_fact_plus_rejects(wh):
    assert wh.rows["staging"] == wh.rows["fact_hr"] + wh.rows["fact_rejects"]


def test_every_fact_row_appears_once_in_each_view(wh):
    n = wh.rows["fact_hr"]
    for view in (M.mart_employee_flat, M.role_view_employee, M.role_view_hr, M.role_view_director):
        df = view(wh)
        assert df.count() == n
        assert df.select("fact_key").distinct().count() == n


MUST_FAIL = [
    {"city": "Springfield", "state": "IL", "region": "South"},
    {"city": "Springfield", "state": "IL", "region": None},
    {"emp_id": "abc"},
    {"emp_id": ""},
    {"emp_id": "12.5"},
    {"salary": ""},
    {"age_in_yrs": ""},
    {"last_hike_percent": "n/a"},
    {"weight_in_kgs": "1000"},
    {"date_of_joining": "2/30/2001"},
    {"salary": "NaN"},
]


@pytest.mark.parametrize("change", MUST_FAIL)
def test_bad_input_fails_without_publishing(spark, store, change):
    rows = [row(1, {}), row(2, change)]
    group = f"fail-{uuid.uuid4().hex[:8]}"
    with pytest.raises(QualityError):
        W.write_warehouse(store, staging_frame(spark, rows), group=group)
    assert store.latest(group) is None


def test_another_build_gives_the_same_tables_and_removes_its_work(spark, store, wh):
    again = W.write_warehouse(store, staging_frame(spark, edge_rows()).repartition(7),
                              group=f"again-{uuid.uuid4().hex[:8]}")
    assert store._list_dirs(f"{again.publication.path}/_work") == []
    for layer in ("fact_hr", "dim_employee", "dim_date", "dim_location"):
        a, b = wh.table(layer), again.table(layer)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dimensions_ignore_faults_in_columns_they_do_not_use(spark, tmp_path):
    from starloom.plans import queries as Q

    # Made-up faults: a city with two regions, and a salary that is no number.
    rows = edge_rows() + [row(60, {"region": "South"}), row(61, {"salary": "lots"})]
    staging_frame(spark, rows).write.parquet(str(tmp_path / "hr_raw.parquet"))
    folder = str(tmp_path)
    assert Q.dim_country(spark, folder).count() == 1
    assert {r["state"] for r in Q.dim_state(spark, folder).collect()} == {"IL", "MO"}
    assert Q.dim_employee(spark, folder).filter("emp_id in (60, 61)").count() == 2
    assert Q.dim_date(spark, folder).count() == 3
    with pytest.raises(QualityError):
        Q.dim_location(spark, folder)
