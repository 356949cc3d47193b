WITH {{staged}}
SELECT 'staging' AS layer, count(*) AS row_count FROM hr_raw
UNION ALL SELECT 'fact_hr', count(*) FROM loaded
UNION ALL SELECT 'dim_employee', count(DISTINCT c_emp_id) FROM clean WHERE emp_id IS NOT NULL
UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT c_city, c_region, c_state FROM clean WHERE c_city IS NOT NULL AND c_state IS NOT NULL)
UNION ALL SELECT 'dim_state', count(DISTINCT c_state) FROM clean
UNION ALL SELECT 'dim_country', CAST(1 AS BIGINT)
UNION ALL SELECT 'dim_gender', CAST(3 AS BIGINT)
UNION ALL SELECT 'dim_age_band', CAST(6 AS BIGINT)
UNION ALL SELECT 'dim_salary_band', CAST(5 AS BIGINT)
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT c_hire AS d FROM clean UNION SELECT c_birth FROM clean) WHERE d IS NOT NULL
