"""Column functions: CSV fields, numbers, dates, rounding and masks."""

import csv
import decimal
import io

from pyspark.sql import functions as F

from starloom.functions import (
    mask_prefix,
    parse_decimal,
    parse_int_id,
    parse_us_date,
    rounded_mean,
)
from starloom.sources.csv_lines import parse_csv_line


def python_fields(line):
    """Reference split: csv module, with unquoted empty fields as None."""
    if line == "":
        return []
    fields = next(csv.reader(io.StringIO(line)))
    out = []
    # Walk the raw text to tell quoted from unquoted empty fields.
    raw = []
    i, cur, quoted = 0, "", False
    while i <= len(line):
        if i == len(line) or (line[i] == "," and not quoted):
            raw.append(cur)
            cur = ""
        else:
            if line[i] == '"':
                quoted = not quoted
            cur += line[i]
        i += 1
    for f, r in zip(fields, raw):
        out.append(None if r == "" else f)
    return out


LINES = [
    'a,b,c',
    'a,,c',
    ',,',
    '"",x,""',
    '"Kavel, Jr.",y',
    '"say ""hi""",z',
    '"a""",b',
    ' spaced , kept ',
    'last,',
    '"only"',
    'x',
]


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(l,) for l in LINES + [""]], "line string")
    got = [r[0] for r in df.select(parse_csv_line("line")).collect()]
    want = [python_fields(l) for l in LINES + [""]]
    assert got == want


def test_numbers(spark):
    df = spark.createDataFrame(
        [(" 017 ",), ("12.5",), ("E-77",), ("NaN",), ("",), ("2147483648",), ("1e3",)], "s string"
    )
    rows = df.select(parse_int_id("s"), parse_decimal("s")).collect()
    assert [r[0] for r in rows] == [17, None, None, None, None, None, None]
    assert rows[1][1] == decimal.Decimal("12.5")
    assert rows[3][1] is None and rows[4][1] is None
    assert rows[6][1] == decimal.Decimal("1000")


def test_us_dates(spark):
    df = spark.createDataFrame(
        [("1/5/2001",), (" 01/05/2001 ",), ("2/30/2026",), ("1/5/01",), ("13/1/2001",)], "s string"
    )
    got = [r[0] for r in df.select(parse_us_date("s")).collect()]
    assert [str(g) if g else None for g in got] == ["2001-01-05", "2001-01-05", None, None, None]


def test_rounded_mean_is_exact(spark):
    values = [("0.01",)] * 5000 + [("0.00",)] * 5001
    df = spark.createDataFrame(values, "v string").select(F.col("v").cast("decimal(12,2)").alias("v"))
    assert df.agg(rounded_mean("v")).collect()[0][0] == decimal.Decimal("0.00")
    tie = spark.createDataFrame([("1.00",), ("1.01",)], "v string").select(
        F.col("v").cast("decimal(12,2)").alias("v")
    )
    assert tie.agg(rounded_mean("v")).collect()[0][0] == decimal.Decimal("1.01")


def test_mask_prefix(spark):
    df = spark.createDataFrame([("900-00-0001",), ("12",), (None,)], "s string")
    assert [r[0] for r in df.select(mask_prefix("s")).collect()] == ["900***", "12***", None]
