"""The flat mart and role datasets, apart from their open fact keys, against DuckDB."""

import pytest

from compare import canon, duckdb_rows, sort_key
from starloom.plans import queries as Q
from starloom.plans import sql

FLAT = """WITH {{staged}},
emp AS (
  SELECT c_emp_id AS emp_id, min(trim(name_prefix)) AS name_prefix, min(trim(first_name)) AS first_name,
    min(trim(last_name)) AS last_name, min(lower(trim(email))) AS email, min(trim(ssn)) AS ssn
  FROM clean WHERE emp_id IS NOT NULL AND c_emp_id IS NOT NULL GROUP BY 1
)
SELECT l.c_emp_id AS emp_id, e.first_name || ' ' || e.last_name AS full_name, e.name_prefix,
  l.gender_label AS gender, l.age_band, l.salary_band, l.c_city AS city, l.c_region AS region,
  l.c_state AS state, 'USA' AS country, l.c_hire AS hire_date,
  CAST(year(l.c_hire) AS INTEGER) AS hire_year, CAST(quarter(l.c_hire) AS INTEGER) AS hire_quarter,
  monthname(l.c_hire) AS hire_month_name, l.c_birth AS birth_date,
  CAST(year(l.c_birth) AS INTEGER) AS birth_year, l.amount AS salary,
  CAST(l.c_weight AS DECIMAL(5,2)) AS weight_kg, l.age_years, l.tenure_years, l.hike_pct AS last_hike_pct,
  e.email, e.ssn
FROM loaded l JOIN emp e ON e.emp_id = l.c_emp_id
"""


@pytest.fixture(scope="module")
def flat_rows(sf_mid):
    names, rows = duckdb_rows(sf_mid, FLAT.replace("{{staged}}", sql._text("staged_rows.sql").strip()))
    return names, rows


def project(names, rows, cols):
    idx = [names.index(c) for c in cols]
    return sorted(canon([tuple(r[i] for i in idx) for r in rows]), key=sort_key)


@pytest.mark.parametrize("name", ["mart_employee_flat", "role_view_director", "role_view_hr",
                                  "role_view_employee"])
def test_view_rows_match(spark, sf_mid, flat_rows, name):
    df = getattr(Q, name)(spark, sf_mid)
    cols = [c for c in df.columns if c not in ("fact_key", "ssn_masked")]
    got = sorted(canon([tuple(r) for r in df.select(*cols).collect()]), key=sort_key)
    names, rows = flat_rows
    assert got == project(names, rows, cols)
    if name == "role_view_hr":
        masked = {r[0] for r in df.select("ssn_masked").collect()}
        ssns = {r[names.index("ssn")] for r in rows}
        assert masked == {None if s is None else s[:3] + "***" for s in ssns}


KEYLESS = {
    "fact_hr": """WITH {{staged}}
SELECT c_emp_id AS emp_id, c_state AS state, c_city AS city, c_gender AS gender_code, age_band,
  salary_band, c_hire AS hire_date, c_birth AS birth_date, amount AS salary,
  CAST(c_weight AS DECIMAL(5,2)) AS weight_kg, age_years, tenure_years, hike_pct AS last_hike_pct
FROM loaded""",
    "dim_state": """WITH {{staged}}
SELECT DISTINCT c_state AS state, CAST(1 AS BIGINT) AS country_key FROM clean WHERE c_state IS NOT NULL""",
    "dim_location": """WITH {{staged}}
SELECT DISTINCT c_city AS city, c_region AS region, c_state AS state FROM clean
WHERE c_city IS NOT NULL AND c_state IS NOT NULL""",
    "dim_date": """WITH {{staged}},
d AS (SELECT c_hire AS full_date FROM clean UNION SELECT c_birth FROM clean)
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year,
  CASE WHEN month(full_date) <= 6 THEN 1 ELSE 2 END AS half, CAST(quarter(full_date) AS INTEGER) AS quarter,
  CAST(month(full_date) AS INTEGER) AS month, monthname(full_date) AS month_name,
  CAST(day(full_date) AS INTEGER) AS day, CAST(isodow(full_date) AS INTEGER) AS iso_weekday,
  dayname(full_date) AS weekday_name, isodow(full_date) IN (6, 7) AS is_weekend
FROM d WHERE full_date IS NOT NULL""",
    "dim_employee": """WITH {{staged}}
SELECT c_emp_id AS emp_id, min(trim(name_prefix)) AS name_prefix, min(trim(first_name)) AS first_name,
  min(trim(last_name)) AS last_name, min(lower(trim(email))) AS email, min(trim(ssn)) AS ssn,
  CAST(min(c_hike) AS DECIMAL(5,2)) AS last_hike_pct
FROM clean WHERE emp_id IS NOT NULL AND c_emp_id IS NOT NULL GROUP BY 1""",
}


@pytest.mark.parametrize("name", sorted(KEYLESS))
def test_keyed_tables_match_without_keys(spark, sf_mid, name):
    names, rows = duckdb_rows(sf_mid, KEYLESS[name].replace("{{staged}}", sql._text("staged_rows.sql").strip()))
    got = sorted(canon([tuple(r) for r in getattr(Q, name)(spark, sf_mid).select(*names).collect()]),
                 key=sort_key)
    assert got == sorted(canon(rows), key=sort_key)


def test_pay_gap_by_state(spark, sf_mid):
    q = """WITH {{staged}}
SELECT c_state AS state,
  count(*) FILTER (WHERE c_gender = 'M') AS m_n, count(*) FILTER (WHERE c_gender = 'F') AS f_n,
  avg(CAST(amount AS DOUBLE)) FILTER (WHERE c_gender = 'M') AS m_avg,
  avg(CAST(amount AS DOUBLE)) FILTER (WHERE c_gender = 'F') AS f_avg
FROM loaded GROUP BY 1"""
    _, rows = duckdb_rows(sf_mid, q.replace("{{staged}}", sql._text("staged_rows.sql").strip()))
    want = {r[0]: r[1:] for r in rows}
    got = {r["state"]: r for r in Q.pay_gap_by_state(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    for state, (m_n, f_n, m_avg, f_avg) in want.items():
        g = got[state]
        assert (g["male_headcount"], g["female_headcount"]) == (m_n, f_n)
        for a, b in ((g["male_avg"], m_avg), (g["female_avg"], f_avg)):
            assert (a is None and b is None) or abs(a - b) <= 1e-6 * max(1.0, abs(b))
        if m_avg and f_avg:
            assert abs(g["ratio"] - f_avg / m_avg) <= 1e-9
        else:
            assert g["ratio"] is None
