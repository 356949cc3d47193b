"""Declared warehouse rules, checked as jobs over the built tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import key_numbers, null_counts, orphan_keys, repeated_keys


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Unique keys of each table: the surrogate key, then natural keys.
UNIQUE_KEYS = {
    "dim_country": [["country_key"], ["country"]],
    "dim_state": [["state_key"], ["state"]],
    "dim_location": [["location_key"], ["city", "state_key"]],
    "dim_employee": [["employee_key"], ["emp_id"]],
    "dim_gender": [["gender_key"], ["gender_code"]],
    "dim_age_band": [["age_band_key"], ["age_band"]],
    "dim_salary_band": [["salary_band_key"], ["salary_band"]],
    "dim_date": [["date_key"], ["full_date"]],
    "fact_hr": [["fact_key"]],
}

# Columns the table definitions require (surrogate keys are covered by UNIQUE_KEYS).
REQUIRED_COLUMNS = {
    "dim_country": ["country"],
    "dim_state": ["state", "country_key"],
    "dim_location": ["city", "state_key"],
    "dim_employee": ["emp_id"],
    "dim_gender": ["gender_code", "gender"],
    "dim_age_band": ["age_band", "age_min", "age_max"],
    "dim_salary_band": ["salary_band", "salary_min", "salary_max"],
    "dim_date": [
        "full_date", "year", "half", "quarter", "month", "month_name", "day", "iso_weekday",
        "weekday_name", "is_weekend",
    ],
    "fact_hr": [
        "emp_id", "employee_key", "location_key", "gender_key", "age_band_key",
        "salary_band_key", "hire_date_key", "birth_date_key", "salary",
    ],
}

# References: (child table, column, parent table, parent key).
REFERENCES = [
    ("dim_state", "country_key", "dim_country", "country_key"),
    ("dim_location", "state_key", "dim_state", "state_key"),
    ("fact_hr", "employee_key", "dim_employee", "employee_key"),
    ("fact_hr", "location_key", "dim_location", "location_key"),
    ("fact_hr", "gender_key", "dim_gender", "gender_key"),
    ("fact_hr", "age_band_key", "dim_age_band", "age_band_key"),
    ("fact_hr", "salary_band_key", "dim_salary_band", "salary_band_key"),
    ("fact_hr", "hire_date_key", "dim_date", "date_key"),
    ("fact_hr", "birth_date_key", "dim_date", "date_key"),
]


def gapless_keys(wh) -> dict[str, int]:
    """The tables whose surrogate keys are exactly 1..n, each once, with their n."""
    numbers = _union([key_numbers(wh.table(table), keys[0][0]).withColumn("table_name", F.lit(table))
                      for table, keys in UNIQUE_KEYS.items()])
    return {r.table_name: r.row_count for r in numbers.collect()
            if r.row_count == r.distinct_keys == (r.max_key or 0) and r.min_key in (1, None)}


def unique_key_violations(wh, gapless: Collection[str] = ()) -> DataFrame:
    """Repeated key values in every table: table_name, key_value, occurrences.

    The surrogate keys of tables in ``gapless`` are known to be unique.
    """
    return _union(
        [
            repeated_keys(wh.table(table), table, key)
            for table, keys in UNIQUE_KEYS.items()
            for key in keys[table in gapless:]
        ]
    )


def not_null_counts(wh) -> DataFrame:
    """NULLs per required column: table_name, column_name, null_count."""
    return _union(
        [null_counts(wh.table(table), table, cols) for table, cols in REQUIRED_COLUMNS.items()]
    )


def foreign_key_violations(wh, gapless: Mapping[str, int] | None = None) -> DataFrame:
    """Orphan references: reference ('child.column'), key_value, rows.

    Where the parent's keys are known to be 1..n (see :func:`gapless_keys`), only values
    outside that range are looked for in the parent.
    """
    def suspects(child: str, fk: str, parent: str) -> DataFrame:
        rows = wh.table(child)
        return rows.filter(~F.col(fk).between(1, gapless[parent])) if parent in (gapless or {}) else rows

    return _union(
        [
            orphan_keys(suspects(child, fk, parent), fk, wh.table(parent), pk, f"{child}.{fk}")
            for child, fk, parent, pk in REFERENCES
        ]
    )
