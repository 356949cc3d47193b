"""Each check reports a planted fault; localised dates and the preview. All rows are made up for the test."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rows import edge_rows, staging_frame
from starloom.plans import access as A
from starloom.plans import checks as C
from starloom.plans import marts as M
from starloom.plans import warehouse as W
from starloom.session import shared_dir
from starloom.sources.store import DatasetStore


@pytest.fixture(scope="module")
def built(spark):
    store = DatasetStore(spark, f"{shared_dir(spark)}/faults-{uuid.uuid4().hex[:8]}")
    return store, W.write_warehouse(store, staging_frame(spark, edge_rows()))


def test_checks_report_a_repeated_key_a_null_and_an_orphan(built):
    _, wh = built
    states = wh.dims.state
    twice = replace(wh, dims=replace(wh.dims, state=states.unionByName(states.filter("state = 'IL'"))))
    assert {r["table_name"] for r in C.unique_key_violations(twice).collect()} == {"dim_state"}
    blank = replace(wh, fact=wh.fact.withColumn("salary", F.when(F.col("emp_id") != 1, F.col("salary"))))
    assert [tuple(r) for r in C.not_null_counts(blank).filter("null_count > 0").collect()] == [("fact_hr", "salary", 1)]
    orphan = replace(wh, dims=replace(wh.dims, gender=wh.dims.gender.filter("gender_code <> 'F'")))
    found = C.foreign_key_violations(orphan).collect()
    assert len(found) == 1 and "gender" in found[0]["reference"] and found[0]["rows"] > 0


def test_portuguese_dates(built):
    _, wh = built
    dates = {str(r["full_date"]): (r["month_name"], r["weekday_name"])
             for r in W.dim_date(W.clean_extract(wh.staging), "pt_BR").collect()}
    assert [x.lower() for x in dates["1990-03-05"]] == ["março", "segunda-feira"]


def test_preview_rows_are_rows_of_the_flat_mart(built):
    _, wh = built
    preview = M.mart_preview(wh)
    flat = {str(r) for r in M.mart_employee_flat(wh).select(preview.columns).collect()}
    shown = preview.collect()
    assert len(shown) == 10 and {str(r) for r in shown} <= flat


def test_a_revoked_dataset_is_out_of_reach_and_names_stay_in_their_folder(spark, built):
    store, wh = built
    grants = [("../x", "role_view_employee"), ("hr", "role_view_hr"), ("hr", "role_view_employee")]
    schema = "role string, dataset string"
    assert len(A.publish_for_role(store, wh, spark.createDataFrame(grants, schema))) == 3
    assert len(store.groups("roles")) == 2
    A.publish_for_role(store, wh, spark.createDataFrame(grants[:2], schema))
    assert set(A.role_publications(store, ["hr"])["hr"]) == {"role_view_hr"}
    old = A.superseded_folders(store, "hr")
    assert len(old) == 1 and store.latest("roles/hr").path not in old
