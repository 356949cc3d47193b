"""Delivery parsing and reports against plain-Python computations."""

import csv
import io
from collections import defaultdict

import duckdb
import pytest

from starloom.plans import deliveries as D
from starloom.plans import queries as Q
from starloom.sources.staging import STAGING_COLUMNS


@pytest.fixture(scope="module")
def files_rows(sf_mid):
    con = duckdb.connect()
    return con.execute(f"SELECT * FROM read_parquet('{sf_mid}/hr_files.parquet')").fetchall()


def split(line):
    fields = next(csv.reader(io.StringIO(line)))
    raw, cur, quoted = [], "", False
    for ch in line + ",":
        if ch == "," and not quoted:
            raw.append(cur)
            cur = ""
        else:
            quoted = (not quoted) if ch == '"' else quoted
            cur += ch
    return [None if r == "" else f for f, r in zip(fields, raw)]


def test_ingest_and_quarantine_cover_every_line(spark, sf_mid, files_rows):
    staged, quarantined = D.ingest_deliveries(spark.read.parquet(f"{sf_mid}/hr_files.parquet"))
    want_staged, want_bad = [], []
    headers = 0
    for name, _, received, line_no, line in files_rows:
        if line_no == 1:
            headers += 1
        elif line == "":
            want_bad.append((name, line_no, "empty", 0))
        else:
            fields = split(line)
            if len(fields) != len(STAGING_COLUMNS):
                want_bad.append((name, line_no, "field_count", len(fields)))
            else:
                want_staged.append((name, line_no, *fields))
    got_staged = sorted(tuple(r) for r in staged.collect())
    got_bad = sorted((r["file_name"], r["line_no"], r["reason"], r["fields"])
                     for r in quarantined.collect())
    assert got_staged == sorted(want_staged)
    assert got_bad == sorted(want_bad)
    assert headers + len(want_staged) + len(want_bad) == len(files_rows)


def test_inventory_counts(spark, sf_mid, files_rows):
    got = {(r["file_name"], r["received_at"]): r for r in Q.delivery_file_inventory(spark, sf_mid).collect()}
    lines = defaultdict(int)
    for name, _, received, _, _ in files_rows:
        lines[(name, received)] += 1
    assert {k: v["lines"] for k, v in got.items()} == dict(lines)
    for r in got.values():
        assert r["data_lines"] + r["bad_lines"] <= r["lines"]
        assert r["header_ok"] is True


def test_latest_records_win_by_extract_then_line(spark, sf_mid, files_rows):
    merged = Q._merged(spark, sf_mid)
    sources = merged.groupBy("source").count().collect()
    assert any(r["source"] == "snapshot" for r in sources)
    latest = {}
    for name, extracted, _, line_no, line in files_rows:
        if line_no == 1 or line == "":
            continue
        fields = split(line)
        if len(fields) != len(STAGING_COLUMNS) or fields[0] is None:
            continue
        t = fields[0].strip(" ")
        if not t.lstrip("+-").isdigit():
            continue
        key = int(t)
        if key not in latest or (extracted, line_no) > latest[key][0]:
            latest[key] = ((extracted, line_no), name, fields[STAGING_COLUMNS.index("salary")])
    delivered = {(r["source"], r["salary"]) for r in merged.filter("source <> 'snapshot'").collect()}
    assert delivered == {(v[1], v[2]) for v in latest.values()}


def test_monthly_changes_add_up(spark, sf_mid):
    changes = Q.headcount_changes_by_month(spark, sf_mid).collect()
    hires = Q.new_hires_by_state_month(spark, sf_mid).collect()
    log = Q.delivered_salary_history(spark, sf_mid).count()
    assert sum(r["joiners"] for r in changes) == sum(r["hires"] for r in hires)
    assert sum(r["salary_changes"] for r in changes) == log


def test_band_moves_cross_band_bounds(spark, sf_mid):
    import decimal

    from starloom.plans.hr_model import SALARY_BAND_SEED

    def band(v):
        for label, lo, hi in SALARY_BAND_SEED:
            if decimal.Decimal(lo) <= v <= decimal.Decimal(hi):
                return label
        return None

    rows = Q.salary_band_moves(spark, sf_mid).collect()
    assert rows
    for r in rows:
        assert r["old_band"] == band(r["old_salary"]) or r["old_band"] is None
        assert r["new_band"] == band(r["new_salary"]) or r["new_band"] is None
        assert r["old_band"] != r["new_band"]
        assert r["direction"] == ("up" if r["new_salary"] > r["old_salary"] else "down")


def test_region_moves_are_real_moves(spark, sf_mid):
    rows = Q.location_moves_by_region(spark, sf_mid).collect()
    assert all(r["old_region"] != r["new_region"] and r["employees"] > 0 for r in rows)
