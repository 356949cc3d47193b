"""Plan shape (JVM-only, no products, pruned scans) and the CSV stage loader."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.plans import marts as M
from starloom.plans.context import warehouse_for
from starloom.plans.warehouse import clean_extract, type_violations
from starloom.sources.staging import STAGING_COLUMNS, load_csv_files


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, sf_small):
    return warehouse_for(spark, sf_small)


@pytest.mark.parametrize("build", [
    M.mart_employee_flat, M.mart_salary_by_state, M.top_payroll_states, M.mart_hires_by_quarter,
    M.mart_band_by_gender, M.role_view_hr, M.role_view_director, M.role_view_employee,
    M.distinct_employees_by_state, M.pay_gap_by_state,
])
def test_marts_stay_in_the_jvm(wh, build):
    text = plan_text(build(wh))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert banned not in text


def test_top_k_is_bounded(wh):
    assert "TakeOrderedAndProject" in plan_text(M.top_payroll_states(wh))


def test_scan_reads_only_needed_columns(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/hr_raw.parquet")
    df = clean_extract(raw).filter(F.col("c_state") == "ZQ").select("c_emp_id")
    text = plan_text(df)
    assert "password" not in text.split("ReadSchema")[1][:2000]
    v = type_violations(raw)
    assert "user_name" not in plan_text(v).split("ReadSchema")[1][:2000]


def test_csv_loader_keeps_empty_and_null_apart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(STAGING_COLUMNS)
    # A made-up record: quoted comma, doubled quotes, a quoted empty and unquoted empties.
    fields = [""] * len(STAGING_COLUMNS)
    fields[0] = "17"
    fields[4] = '"Kavel, Jr."'
    fields[2] = '"Say ""Hi"""'
    fields[5] = '""'
    fields[6] = " spaced "
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(fields) + "\n")
    row = load_csv_files(spark, folder).collect()
    assert len(row) == 1
    r = row[0]
    assert r["emp_id"] == "17" and r["last_name"] == "Kavel, Jr." and r["first_name"] == 'Say "Hi"'
    assert r["gender"] == "" and r["email"] == " spaced " and r["name_prefix"] is None


def test_csv_loader_fails_on_wrong_field_count(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(STAGING_COLUMNS)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(["1"] * (len(STAGING_COLUMNS) - 1)) + "\n")
    with pytest.raises(Exception):
        load_csv_files(spark, folder).collect()


def test_csv_round_trip_of_the_extract(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/hr_raw.parquet").select(*STAGING_COLUMNS)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (raw.write.mode("append").option("header", "true").option("escape", '"')
        .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false").csv(f"{folder}/csv"))
    back = load_csv_files(spark, f"{folder}/csv")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_published_marts_are_session_views(spark, sf_small):
    from starloom.plans import queries as Q

    counts = {r["dataset"]: r["row_count"] for r in Q.hr_mart_publish(spark, sf_small).collect()}
    for name, n in counts.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").collect()[0][0] == n


def test_key_numbering_never_uses_one_partition(spark, sf_small):
    from starloom.operators import assign_surrogate_keys

    raw = spark.read.parquet(f"{sf_small}/hr_raw.parquet")
    keyed = assign_surrogate_keys(raw.select("emp_id", "salary"), "k", ["emp_id", "salary"])
    text = plan_text(keyed)
    assert "SinglePartition" not in text
    assert "BroadcastHashJoin" in text


def test_odd_tables_stop_the_build_but_not_staging_reports(spark, data_root):
    import uuid

    from starloom.operators import QualityError
    from starloom.plans import queries as Q
    from starloom.plans import warehouse as W
    from starloom.session import shared_dir
    from starloom.sources.store import DatasetStore

    odd = os.path.join(data_root, "odd")
    conflicts = Q.check_unique_location(spark, odd).collect()
    assert conflicts and all(r["regions"] >= 2 for r in conflicts)
    store = DatasetStore(spark, f"{shared_dir(spark)}/odd-{uuid.uuid4().hex[:8]}")
    with pytest.raises(QualityError):
        W.write_warehouse(store, spark.read.parquet(f"{odd}/hr_raw.parquet"))
    assert store.latest("warehouse") is None
    profile = Q.staging_column_profile(spark, odd).collect()
    assert len(profile) == len(STAGING_COLUMNS)
    staged, bad = (x.count() for x in Q.D.ingest_deliveries(spark.read.parquet(f"{odd}/hr_files.parquet")))
    lines = spark.read.parquet(f"{odd}/hr_files.parquet")
    assert staged + bad + lines.filter("line_no = 1").count() == lines.count()
