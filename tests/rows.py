"""Small staged extracts built by the tests.

Every name, e-mail address, SSN and city below is made up for the tests.
"""

from __future__ import annotations

from starloom.sources.staging import STAGING_COLUMNS, STAGING_SCHEMA

BASE = {
    "name_prefix": "Ms.", "first_name": "Ana", "last_name": "Lima", "gender": "F",
    "email": "Ana@Example.com", "date_of_birth": "3/5/1990", "age_in_yrs": "30.00",
    "weight_in_kgs": "60", "date_of_joining": "01/07/2024", "age_in_company": "2.50",
    "salary": "50000", "last_hike_percent": "21%", "ssn": "900-00-0001",
    "city": "Springfield", "state": "IL", "region": "Midwest",
    "password": "made-up-secret",
}

# Changes to the base row, one staged row each; emp_id is the row number unless set.
EDGE_CHANGES = [
    {},
    {"state": " il ", "gender": " m "},
    {"state": "MO"},
    {"gender": None},
    {"gender": ""},
    {"gender": "X"},
    {"age_in_yrs": "25.00"},
    {"age_in_yrs": "25.50"},
    {"age_in_yrs": "26.00"},
    {"age_in_yrs": None},
    {"salary": "40000"},
    {"salary": "40000.50"},
    {"salary": "40001"},
    {"salary": "10000000"},
    {"salary": None},
    {"emp_id": None},
    {"first_name": "Zoe", "last_name": "Abreu", "last_hike_percent": "9%"},
    {"emp_id": "017", "first_name": "Bia", "last_name": "Souza", "last_hike_percent": "10%"},
    {"first_name": None, "ssn": None},
    {"weight_in_kgs": "", "age_in_company": "", "last_hike_percent": ""},
    {"date_of_birth": None, "date_of_joining": "12/31/1999"},
    {"city": " "},
    {"state": None},
]


def row(number: int, changes: dict) -> tuple:
    values = {c: None for c in STAGING_COLUMNS}
    values.update(BASE)
    values["emp_id"] = str(number)
    values.update(changes)
    return tuple(values[c] for c in STAGING_COLUMNS)


def edge_rows() -> list[tuple]:
    return [row(i + 1, ch) for i, ch in enumerate(EDGE_CHANGES)]


def staging_frame(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)
