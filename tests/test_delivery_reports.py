"""Delivery reports against plain-Python versions that parse lines with the csv module."""

import datetime as dt
import re
from collections import defaultdict

import duckdb
import pytest

from starloom.plans import queries as Q
from starloom.sources.staging import STAGING_COLUMNS
from test_deliveries import split

COL = {c: i for i, c in enumerate(STAGING_COLUMNS)}


def int_id(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if re.match(r"^[+-]?[0-9]+$", t) and -2**31 <= int(t) < 2**31 else None


@pytest.fixture(scope="module")
def tables(sf_mid):
    con = duckdb.connect()
    files = con.execute(f"SELECT * FROM read_parquet('{sf_mid}/hr_files.parquet')").fetchall()
    raw = con.execute(f"SELECT emp_id, city, state FROM read_parquet('{sf_mid}/hr_raw.parquet')").fetchall()
    records = {}
    for name, extracted, _, line_no, line in files:
        if line_no == 1 or line == "":
            continue
        fields = split(line)
        if len(fields) != len(STAGING_COLUMNS):
            continue
        i = int_id(fields[0])
        if i is not None:
            records[(name, line_no)] = (i, extracted, line_no, fields)
    return files, raw, list(records.values())


def location(city, state):
    c = None if city is None else city.strip(" ")
    s = None if state is None else state.strip(" ").upper()
    return (c, s) if c and s else None


def test_new_hires_by_state_month(spark, sf_mid, tables):
    files, raw, records = tables
    staged = {int_id(e) for e, _, _ in raw} - {None}
    first = {}
    for i, extracted, line_no, fields in records:
        if i not in staged and (i not in first or (extracted, line_no) < first[i][:2]):
            first[i] = (extracted, line_no, fields)
    want = defaultdict(int)
    for extracted, _, fields in first.values():
        st = fields[COL["state"]]
        st = st.strip(" ").upper() if st is not None and st.strip(" ") else None
        want[(st, dt.date(extracted.year, extracted.month, 1))] += 1
    got = {(r["state"], r["month"]): r["hires"] for r in Q.new_hires_by_state_month(spark, sf_mid).collect()}
    assert got == dict(want)


def test_employee_transfers(spark, sf_mid, tables):
    files, raw, records = tables
    latest = {}
    for i, extracted, line_no, fields in records:
        if i not in latest or (extracted, line_no) > latest[i][:2]:
            latest[i] = (extracted, line_no, fields)
    staged_locs = defaultdict(set)
    staged_ids = set()
    for e, city, state in raw:
        i = int_id(e)
        if i is None:
            continue
        staged_ids.add(i)
        loc = location(city, state)
        if loc:
            staged_locs[i].add(loc)
    want = {}
    for i, (_, _, fields) in latest.items():
        loc = location(fields[COL["city"]], fields[COL["state"]])
        if i in staged_ids and loc and loc not in staged_locs[i]:
            want[i] = (len(staged_locs[i]), loc[0], loc[1])
    got = {r["emp_id"]: (r["old_locations"], r["new_city"], r["new_state"])
           for r in Q.employee_transfers(spark, sf_mid).collect()}
    assert got == want


def test_late_deliveries_limit(spark, sf_mid, tables):
    files, _, _ = tables
    deliveries = {}
    for name, extracted, received, _, _ in files:
        deliveries[(name, received)] = extracted
    first = {}
    for (name, received), extracted in deliveries.items():
        if name not in first or received < first[name][0]:
            first[name] = (received, extracted)
    want = {}
    for (name, received), extracted in deliveries.items():
        over = sum(1 for g, (fr, ge) in first.items() if ge > extracted and fr < received)
        lag = (received - extracted).total_seconds() / 3600
        if lag > 24 or over > 0:
            want[(name, received)] = over
    got = {(r["file_name"], r["received_at"]): r["overtaken"] for r in Q.late_deliveries(spark, sf_mid).collect()}
    assert got == want
