"""Pay periods, value overlap, delivery summaries and record linkage. All people are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from starloom.operators.linkage import link_records
from starloom.operators.overlap import column_value_overlap
from starloom.plans import queries as Q
from starloom.plans.delivery_summaries import employees_by_period
from starloom.plans.pay_periods import salary_cost_by_month


def test_salary_cost_counts_each_valid_day(spark):
    d = dt.date
    versions = [
        (1, d(2026, 6, 30), d(2026, 7, 11), Decimal("36500.00"), "IL"), (1, d(2026, 7, 11), None, Decimal("73000.00"), "IL"),
        (2, d(2026, 6, 30), d(2026, 7, 1), Decimal("1.00"), "IL"), (2, d(2026, 7, 5), d(2026, 7, 5), Decimal("1.00"), "IL"),
        (3, d(2026, 8, 31), None, None, ""), (4, d(2026, 8, 1), d(2027, 1, 1), Decimal("0.01"), "TX")]
    df = spark.createDataFrame(versions, "emp_id int, valid_from date, valid_to date, salary decimal(12,2), state string")
    got = {tuple(r) for r in salary_cost_by_month(df, d(2026, 7, 1), d(2026, 8, 1)).collect()}
    assert got == {(d(2026, 7, 1), "IL", 1, 31, Decimal("5200.00")), (d(2026, 8, 1), "IL", 1, 31, Decimal("6200.00")),
                   (d(2026, 8, 1), None, 1, 1, Decimal("0.00")), (d(2026, 8, 1), "TX", 1, 31, Decimal("0.00"))}


def test_overlap_equals_comparing_all_pairs(spark):
    rng = random.Random(2)
    names = [f"c{i}" for i in range(40)]
    tables = {t: [[rng.choice([None, "", " ", *(str(rng.randrange(60)) for _ in range(3))]) if c < 30 else f" {c} "
                   for c in range(40)] for _ in range(25)] for t in ("a", "b")}
    sets = {f"{t}.{n}": {r[k].strip(" ") for r in rows if (r[k] or "").strip(" ")} for t, rows in tables.items() for k, n in enumerate(names)}
    want = {(x, y, len(a), len(a & b), a <= b) for x, a in sets.items() for y, b in sets.items() if x != y and a & b}
    frames = {t: spark.createDataFrame(rows * 2, ", ".join(f"{n} string" for n in names)) for t, rows in tables.items()}
    assert {tuple(r) for r in column_value_overlap(frames).collect()} == want


def test_periods_merge_monthly_summaries(spark):
    months = {1: range(0, 3000), 2: range(1500, 4000), 4: range(0, 100)}
    rows = [(dt.date(2026, m, 1), "IL", i) for m, ids in months.items() for i in ids] + [(dt.date(2026, 2, 1), "TX", 5)]
    sketches = spark.createDataFrame(rows, "month date, state string, id int").selectExpr("*").groupBy("state", "month").agg(
        {"id": "hll_sketch_agg"}).withColumnRenamed("hll_sketch_agg(id, 12)", "sketch")
    got = {(r["state"], r["first_month"].month, r["last_month"].month): r["employees"] for r in employees_by_period(sketches).collect()}
    assert got.pop(("TX", 2, 2)) == 1
    assert set(got) == {("IL", a, b) for a in months for b in months if a <= b}
    for (_, a, b), estimate in got.items():
        exact = len(set().union(*(ids for m, ids in months.items() if a <= m <= b)))
        assert abs(estimate - exact) <= 0.05 * exact


def test_misspelt_records_find_their_entry(spark):
    rng = random.Random(9)
    syllables = ["ka", "lo", "mi", "tre", "sun", "vor", "pel", "dra", "qui", "nos"]
    word = lambda n: "".join(rng.choice(syllables) for _ in range(n))
    fields = ["first", "last", "town", "born"]
    people = [(i, word(2), word(3), word(2), f"{rng.randrange(1, 29)}/{rng.randrange(1, 13)}/{rng.randrange(1950, 2000)}") for i in range(1500)]
    records = []
    for i, *values in people[:900]:
        k = rng.randrange(4)
        at = rng.randrange(len(values[k]))
        values[k] = values[k][:at] + "x" + values[k][at + 1:]
        records.append((i, *values))
    register = people[300:]  # the first 300 are strangers to it
    schema = ", ".join(f"{f} string" for f in fields)
    got = link_records(spark.createDataFrame(records, f"rid int, {schema}"), spark.createDataFrame(register + register[:50], f"id int, {schema}"),
                       "rid", "id", fields, [["first", "last"], ["town", "born"]]).collect()
    assert len(got) == 900
    linked = [(r["rid"], r["matched_id"]) for r in got if r["matched_id"] is not None]
    assert sum(a == b for a, b in linked) >= 0.98 * len(linked)
    assert sum(a == b for a, b in linked) >= 0.95 * 600
    assert all((r["probability"] is None) == (r["matched_id"] is None) for r in got)


def test_cube_tells_only_repeated_ids_apart(spark, sf_small):
    plan = Q.workforce_cube(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Expand" in line]
    assert grouped and not any("emp_id" in line for line in grouped)
