"""Type-fit rules: exact findings on made-up values, and the delivery check in Python."""

import datetime as dt
import decimal
import re

import duckdb

from rows import row, staging_frame
from starloom.plans import queries as Q
from starloom.plans.warehouse import type_violations
from starloom.sources.staging import STAGING_COLUMNS
from test_deliveries import split

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def fits(text, p, s):
    t = text.strip(" ")
    if not NUMBER.match(t):
        return False
    v = decimal.Decimal(t).quantize(decimal.Decimal(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)
    whole_digits = len(str(int(abs(v)))) if abs(v) >= 1 else 0
    return whole_digits <= p - s


def is_date(text):
    m = DATE.match(text.strip(" "))
    if not m:
        return False
    try:
        dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        return True
    except ValueError:
        return False


def ok(column, v):
    if column == "emp_id":
        t = v.strip(" ")
        return bool(re.match(r"^[+-]?[0-9]+$", t)) and -2**31 <= int(t) < 2**31
    if column == "salary":
        return fits(v, 12, 2)
    if column == "age_in_yrs":
        return fits(v, 5, 2)
    if column in ("weight_in_kgs", "age_in_company"):
        return v == "" or fits(v, 5, 2)
    if column == "last_hike_percent":
        t = v.strip(" ").replace("%", "")
        return t == "" or fits(t, 5, 2)
    if column in ("date_of_birth", "date_of_joining"):
        return is_date(v)
    return True


RULED = ["emp_id", "salary", "age_in_yrs", "weight_in_kgs", "age_in_company", "last_hike_percent",
         "date_of_birth", "date_of_joining"]


def test_staging_findings_on_made_up_values(spark):
    bad = [
        {"emp_id": "E-77"}, {"emp_id": "12.5"}, {"emp_id": "2147483648"}, {"salary": ""},
        {"salary": "NaN"}, {"salary": "10000000000"}, {"age_in_yrs": "abc"},
        {"weight_in_kgs": "1000"}, {"weight_in_kgs": "  "}, {"last_hike_percent": "n/a"},
        {"date_of_joining": "2/30/2026"}, {"date_of_birth": "1990-03-05"},
        {"age_in_company": "Infinity"},
    ]
    rows = [row(1, {})] + [row(i + 2, ch) for i, ch in enumerate(bad)] + [row(99, {"salary": ""})]
    got = {(r["column_name"], r["value"]): r["rows"]
           for r in type_violations(staging_frame(spark, rows)).collect()}
    want = {}
    for ch in bad + [{"salary": ""}]:
        (c, v), = ch.items()
        want[(c, v)] = want.get((c, v), 0) + 1
    assert got == want


def test_delivery_findings_match_python(spark, sf_mid):
    con = duckdb.connect()
    files = con.execute(f"SELECT * FROM read_parquet('{sf_mid}/hr_files.parquet')").fetchall()
    want = set()
    for name, _, received, line_no, line in files:
        if line_no == 1 or line == "":
            continue
        fields = split(line)
        if len(fields) != len(STAGING_COLUMNS):
            continue
        for c in RULED:
            v = fields[STAGING_COLUMNS.index(c)]
            if v is not None and not ok(c, v):
                want.add((name, received, line_no, c, v))
    got = sorted(tuple(r) for r in Q.check_type_fit_deliveries(spark, sf_mid).collect())
    assert got == sorted((n, l, c, v) for n, _, l, c, v in want)
    assert got


def test_reference_sql_agrees_on_made_up_values(spark):
    import pandas as pd

    from starloom.plans import sql

    bad = [{"emp_id": "E-77"}, {"salary": ""}, {"weight_in_kgs": "1000"}, {"last_hike_percent": "n/a"},
           {"date_of_joining": "2/30/2026"}, {"age_in_yrs": "NaN"}, {"age_in_company": ""}]
    rows = [row(1, {})] + [row(i + 2, ch) for i, ch in enumerate(bad)]
    con = duckdb.connect()
    con.register("hr_raw", pd.DataFrame(rows, columns=STAGING_COLUMNS))
    want = {(c, v, n) for c, v, n in con.execute(sql.statement("check_type_fit_staging")).fetchall()}
    got = {tuple(r) for r in type_violations(staging_frame(spark, rows)).collect()}
    assert got == want and len(got) == 6
