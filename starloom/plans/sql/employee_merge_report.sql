WITH {{staged}},
ids AS (SELECT * FROM clean WHERE emp_id IS NOT NULL AND c_emp_id IS NOT NULL),
counts AS (
  SELECT c_emp_id AS emp_id, count(*) AS staged_rows, count(DISTINCT emp_id) AS spellings
  FROM ids GROUP BY 1 HAVING count(*) > 1
),
full_rows AS (
  SELECT c_emp_id AS emp_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT c_emp_id, emp_id, name_prefix, first_name, middle_initial, last_name, gender, email, fathers_name, mothers_name, mothers_maiden_name, date_of_birth, time_of_birth, age_in_yrs, weight_in_kgs, date_of_joining, quarter_of_joining, half_of_joining, year_of_joining, month_of_joining, month_name_of_joining, short_month, day_of_joining, dow_of_joining, short_dow, age_in_company, salary, last_hike_percent, ssn, phone, place_name, county, city, state, zip, region, user_name, password FROM ids) GROUP BY 1
),
merged AS (
  SELECT c_emp_id AS emp_id, min(trim(name_prefix)) AS np, min(trim(first_name)) AS fn,
    min(trim(last_name)) AS ln, min(lower(trim(email))) AS em, min(trim(ssn)) AS sn,
    CAST(min(c_hike) AS DECIMAL(5,2)) AS hk
  FROM ids GROUP BY 1
),
mixed AS (
  SELECT m.emp_id, NOT bool_or(
      trim(i.name_prefix) IS NOT DISTINCT FROM m.np AND trim(i.first_name) IS NOT DISTINCT FROM m.fn
      AND trim(i.last_name) IS NOT DISTINCT FROM m.ln AND lower(trim(i.email)) IS NOT DISTINCT FROM m.em
      AND trim(i.ssn) IS NOT DISTINCT FROM m.sn AND CAST(i.c_hike AS DECIMAL(5,2)) IS NOT DISTINCT FROM m.hk
    ) AS mixed
  FROM merged m JOIN ids i ON i.c_emp_id = m.emp_id GROUP BY 1
),
facts AS (SELECT c_emp_id AS emp_id, count(*) AS fact_rows FROM loaded GROUP BY 1)
SELECT c.emp_id, c.staged_rows, f.distinct_rows, c.spellings, coalesce(x.fact_rows, 0) AS fact_rows,
  m.mixed
FROM counts c JOIN full_rows f USING (emp_id) JOIN mixed m USING (emp_id)
LEFT JOIN facts x USING (emp_id)
