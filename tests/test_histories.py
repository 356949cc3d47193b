"""Salary change log and versioned employee history against plain Python."""

import datetime as dt
import decimal
import re
from collections import defaultdict

import pytest

from starloom.plans import deliveries as D

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def num(text):
    if text is None:
        return None
    t = text.strip(" ")
    return decimal.Decimal(t) if NUMBER.match(t) else None


def int_id(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if re.match(r"^[+-]?[0-9]+$", t) and -2**31 <= int(t) < 2**31 else None


@pytest.fixture(scope="module")
def inputs(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/hr_raw.parquet")
    files = spark.read.parquet(f"{sf_mid}/hr_files.parquet")
    recs = [r.asDict() for r in D.delivered_records(files).collect()]
    staged = [r.asDict() for r in raw.select("emp_id", "salary", "city", "state").collect()]
    return raw, files, recs, staged


def q2(d):
    return None if d is None else d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_salary_history(inputs):
    raw, files, recs, staged = inputs
    start = defaultdict(lambda: None)
    for r in staged:
        i, v = int_id(r["emp_id"]), num(r["salary"])
        if i is not None and v is not None and (start[i] is None or v > start[i]):
            start[i] = v
    per_id = defaultdict(list)
    for r in recs:
        v = num(r["salary"])
        if v is not None:
            per_id[r["rec_id"]].append((r["extracted_at"], r["line_no"], r["file_name"], v))
    want = set()
    for i, rows in per_id.items():
        prev = start[i] if i in start else None
        for extracted, line_no, name, v in sorted(rows):
            if prev is None or v != prev:
                want.add((i, name, line_no, extracted, q2(prev), q2(v)))
            prev = v
    got = {tuple(r) for r in D.delivered_salary_history(raw, files).collect()}
    assert got == want
