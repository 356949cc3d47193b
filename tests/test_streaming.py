"""Streaming jobs survive a restart and give the batch answer.

The delivery lines below are made up for the test.
"""

import datetime as dt
import uuid

import pytest

from starloom.session import shared_dir
from starloom.sources.staging import STAGING_COLUMNS
from starloom.streaming import deliveries as S

HEADER = ",".join(STAGING_COLUMNS)


def record(emp_id, salary, state="IL", city="Springfield"):
    values = {c: "" for c in STAGING_COLUMNS}
    values.update(emp_id=emp_id, salary=salary, state=state, city=city,
                  date_of_birth="3/5/1990", date_of_joining="7/1/2026", age_in_yrs="30.00")
    return ",".join(values[c] for c in STAGING_COLUMNS)


T0 = dt.datetime(2026, 7, 10, 3, 0, 0)


def delivery(name, extracted, received, lines):
    rows = [(name, extracted, received, 1, HEADER)]
    rows += [(name, extracted, received, i + 2, l) for i, l in enumerate(lines)]
    return rows


@pytest.fixture()
def root(spark):
    return f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"


def land(spark, landing, i, rows):
    spark.createDataFrame(rows, S.HR_FILES_SCHEMA).coalesce(1).write.parquet(
        f"{landing}/arrival={i:04d}"
    )


def run(job):
    q = job()
    q.awaitTermination()
    assert q.exception() is None


def test_latest_salary_survives_restart_and_late_files(spark, root):
    landing = f"{root}/landing"
    newer = delivery("f2.csv", T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, hours=1),
                     [record("7", "70000"), record("8", "80000")])
    older = delivery("f1.csv", T0, T0 + dt.timedelta(days=3),
                     [record("7", "60000"), record("9", "90000"), "", "1,2,3"])
    land(spark, landing, 0, newer)

    def job():
        stream = S.delivery_stream(spark, f"{landing}/*")
        return S.start_latest_salaries(stream, f"{root}/log", f"{root}/ckpt")

    run(job)
    land(spark, landing, 1, older)
    run(job)
    run(job)
    got = {r["emp_id"]: (r["salary"], r["file_name"])
           for r in S.read_latest_salaries(spark, f"{root}/log").collect()}
    assert got == {7: ("70000", "f2.csv"), 8: ("80000", "f2.csv"), 9: ("90000", "f1.csv")}


def test_staging_stream_counts_redelivered_lines_once(spark, root):
    landing = f"{root}/landing"
    first = delivery("f1.csv", T0, T0 + dt.timedelta(hours=1), [record("1", "10"), ""])
    again = delivery("f1.csv", T0, T0 + dt.timedelta(days=1), [record("1", "10"), ""])
    land(spark, landing, 0, first)

    def job():
        stream = S.delivery_stream(spark, f"{landing}/*")
        return S.start_staging(stream, f"{root}/out", f"{root}/ckpt")

    run(job)
    land(spark, landing, 1, again)
    land(spark, landing, 2, first)
    run(job)
    staged = S.read_staged(spark, f"{root}/out").collect()
    assert [(r["file_name"], r["line_no"], r["emp_id"]) for r in staged] == [("f1.csv", 2, "1")]
    bad = S.read_staging_quarantine(spark, f"{root}/out").collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(3, "empty")]


def test_quarantine_sink_keeps_redeliveries_and_drops_copies(spark, root):
    landing = f"{root}/landing"
    rows = delivery("f1.csv", T0, T0 + dt.timedelta(hours=1), ["", record("E-77", "10")])
    resent = delivery("f1.csv", T0, T0 + dt.timedelta(days=2), ["", record("E-77", "10")])
    land(spark, landing, 0, rows)
    land(spark, landing, 1, rows)

    def job():
        stream = S.delivery_stream(spark, f"{landing}/*")
        return S.start_quarantine(stream, f"{root}/q", f"{root}/ckpt")

    run(job)
    land(spark, landing, 2, resent)
    run(job)
    got = sorted((r["received_at"].day, r["line_no"], r["reason"])
                 for r in S.read_quarantine(spark, f"{root}/q").collect())
    assert got == [(10, 2, "empty"), (10, 3, "bad_value"), (12, 2, "empty"), (12, 3, "bad_value")]


def test_new_hires_drop_late_files_and_known_ids(spark, root):
    landing = f"{root}/landing"
    day = dt.timedelta(days=1)
    land(spark, landing, 0, delivery("f1.csv", T0, T0 + 7 * day, [record("1", "10"), record("2", "10", "tx ")]))
    # Received one second too late.
    land(spark, landing, 1, delivery("f0.csv", T0 - day, T0 + 6 * day + dt.timedelta(seconds=1),
                                     [record("2", "10"), record("3", "10")]))

    def job():
        return S.start_new_hires_by_day(S.delivery_stream(spark, f"{landing}/*"), f"{root}/log", f"{root}/ckpt")

    run(job)
    land(spark, landing, 2, delivery("f2.csv", T0 + day, T0 + day, [record("2", "10", "AK"), record("4", "10", " ")]))
    run(job)
    known = spark.createDataFrame([("1",)], "emp_id string")
    got = {(r["day"].day, r["state"], r["hires"])
           for r in S.read_new_hires_by_day(spark, f"{root}/log", known).collect()}
    assert got == {(10, "TX", 1), (11, None, 1)}


def test_hourly_counts_keep_repeats_and_late_rows(spark, root):
    landing = f"{root}/landing"
    rows = delivery("f1.csv", T0, T0 + dt.timedelta(minutes=59), [record("1", "10"), ""])
    land(spark, landing, 0, rows)

    def job():
        return S.start_hourly_line_counts(S.delivery_stream(spark, f"{landing}/*"), f"{root}/log", f"{root}/ckpt")

    run(job)
    land(spark, landing, 1, rows + delivery("f2.csv", T0, T0 + dt.timedelta(days=9), ["1,2"]))
    run(job)
    got = {(r["window_start"], r["files"], r["lines"], r["staged"], r["quarantined"])
           for r in S.read_hourly_line_counts(spark, f"{root}/log").collect()}
    assert got == {(T0, 1, 6, 2, 2), (T0 + dt.timedelta(days=9), 1, 2, 0, 1)}
