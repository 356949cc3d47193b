"""Stored layers, erasure and load changes. All employees are made up for the test."""

import uuid

import pytest
from pyspark.sql import functions as F

from rows import edge_rows, row, staging_frame
from starloom.plans import marts as M
from starloom.plans import warehouse as W
from starloom.plans.load_changes import fact_changes
from starloom.plans.retention import erase_employees, publish_with_flat_mart
from starloom.session import shared_dir
from starloom.sources.store import DatasetStore


@pytest.fixture()
def store(spark):
    return DatasetStore(spark, f"{shared_dir(spark)}/retention-{uuid.uuid4().hex[:8]}")


def test_erased_employees_are_in_no_stored_file(spark, store):
    rows = edge_rows() + [row(0, {"emp_id": "0017"}), row(0, {"emp_id": "x17"})]
    W.write_warehouse(store, staging_frame(spark, edge_rows()))
    W.write_warehouse(store, staging_frame(spark, rows[:-1]))
    wh = publish_with_flat_mart(store, "warehouse")
    erased = spark.createDataFrame([(17,), (5,), (12,), (999,)], "emp_id int")
    before = {r["fact_key"] for r in wh.fact.filter("emp_id not in (5, 12, 17)").collect()}
    got = [tuple(r) for r in erase_employees(store, wh, erased).collect()]
    assert got == [("staging", 24, 5, 19), ("dim_employee", 21, 3, 18), ("fact_hr", 14, 4, 10), ("mart_employee_flat", 14, 4, 10)]
    for version in store.versions("warehouse"):
        for table in store.tables("warehouse", version):
            stored = store.read_version("warehouse", version, table)
            if "emp_id" in stored.columns:
                assert stored.filter("cast(emp_id as int) in (5, 12, 17)").count() == 0
    left = W.read_warehouse(store)
    assert {r["fact_key"] for r in left.fact.collect()} == before
    assert {r["rows_removed"] for r in erase_employees(store, left, erased).collect()} == {0}


def test_fact_changes(spark, store):
    def fact(rows):
        return M.fact_rows(W.write_warehouse(store, staging_frame(spark, rows))).drop("fact_key")

    base = [row(1, {}), row(2, {}), row(2, {}), row(3, {}), row(4, {})]
    before = fact(base)
    after = fact([row(1, {"salary": "60000", "weight_in_kgs": ""}), row(2, {}), row(3, {}), row(5, {})])
    got = {r["emp_id"]: (r["rows_before"], r["rows_after"], r["rows_removed"], r["rows_added"],
                         int(r["payroll_before"]), int(r["payroll_after"]), r["changed_columns"])
           for r in fact_changes(before, after).collect()}
    assert got == {1: (1, 1, 1, 1, 50000, 60000, "salary,weight_kg"), 2: (2, 1, 1, 0, 100000, 50000, None),
                   4: (1, 0, 1, 0, 50000, 0, None), 5: (0, 1, 0, 1, 0, 50000, None)}
    assert fact_changes(before, before.select(*map(F.col, before.columns))).count() == 0
