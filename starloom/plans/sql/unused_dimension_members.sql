WITH {{staged}},
emp AS (SELECT DISTINCT c_emp_id AS k FROM clean WHERE emp_id IS NOT NULL AND c_emp_id IS NOT NULL),
loc AS (SELECT DISTINCT c_city AS city, c_state AS state FROM clean WHERE c_city IS NOT NULL AND c_state IS NOT NULL),
st AS (SELECT DISTINCT c_state AS k FROM clean WHERE c_state IS NOT NULL),
dates AS (SELECT DISTINCT d AS k FROM (SELECT c_hire AS d FROM clean UNION ALL SELECT c_birth FROM clean) WHERE d IS NOT NULL),
used_dates AS (SELECT c_hire AS k FROM loaded UNION SELECT c_birth FROM loaded)
SELECT 'dim_employee' AS dimension, (SELECT count(*) FROM emp) AS members,
  (SELECT count(*) FROM emp WHERE k NOT IN (SELECT c_emp_id FROM loaded)) AS unused
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM loc),
  (SELECT count(*) FROM loc WHERE (city, state) NOT IN (SELECT (c_city, c_state) FROM loaded))
UNION ALL SELECT 'dim_state', (SELECT count(*) FROM st),
  (SELECT count(*) FROM st WHERE k NOT IN (SELECT c_state FROM loaded))
UNION ALL SELECT 'dim_gender', CAST(3 AS BIGINT),
  (SELECT count(*) FROM genders WHERE gender_code NOT IN (SELECT c_gender FROM loaded))
UNION ALL SELECT 'dim_age_band', CAST(6 AS BIGINT),
  (SELECT count(*) FROM age_bands WHERE age_band NOT IN (SELECT age_band FROM loaded))
UNION ALL SELECT 'dim_salary_band', CAST(5 AS BIGINT),
  (SELECT count(*) FROM salary_bands WHERE salary_band NOT IN (SELECT salary_band FROM loaded))
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dates),
  (SELECT count(*) FROM dates WHERE k NOT IN (SELECT k FROM used_dates))
