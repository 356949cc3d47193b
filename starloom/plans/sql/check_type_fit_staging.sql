WITH cells AS (
  SELECT 'emp_id' AS column_name, emp_id AS v, (regexp_full_match(trim(emp_id), '[+-]?[0-9]+') AND try_cast(trim(emp_id) AS INTEGER) IS NOT NULL) AS ok FROM hr_raw
  UNION ALL SELECT 'salary' AS column_name, salary AS v, (regexp_full_match(trim(salary), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(try_cast(trim(salary) AS DECIMAL(38,18)) AS DECIMAL(12,2)) IS NOT NULL) AS ok FROM hr_raw
  UNION ALL SELECT 'age_in_yrs' AS column_name, age_in_yrs AS v, (regexp_full_match(trim(age_in_yrs), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(try_cast(trim(age_in_yrs) AS DECIMAL(38,18)) AS DECIMAL(5,2)) IS NOT NULL) AS ok FROM hr_raw
  UNION ALL SELECT 'weight_in_kgs' AS column_name, weight_in_kgs AS v, (weight_in_kgs = '' OR (regexp_full_match(trim(weight_in_kgs), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(try_cast(trim(weight_in_kgs) AS DECIMAL(38,18)) AS DECIMAL(5,2)) IS NOT NULL)) AS ok FROM hr_raw
  UNION ALL SELECT 'age_in_company' AS column_name, age_in_company AS v, (age_in_company = '' OR (regexp_full_match(trim(age_in_company), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(try_cast(trim(age_in_company) AS DECIMAL(38,18)) AS DECIMAL(5,2)) IS NOT NULL)) AS ok FROM hr_raw
  UNION ALL SELECT 'last_hike_percent' AS column_name, last_hike_percent AS v, (replace(trim(last_hike_percent), '%', '') = '' OR (regexp_full_match(trim(replace(trim(last_hike_percent), '%', '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(try_cast(trim(replace(trim(last_hike_percent), '%', '')) AS DECIMAL(38,18)) AS DECIMAL(5,2)) IS NOT NULL)) AS ok FROM hr_raw
  UNION ALL SELECT 'date_of_birth' AS column_name, date_of_birth AS v, (regexp_full_match(trim(date_of_birth), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(trim(date_of_birth), '%m/%d/%Y') IS NOT NULL) AS ok FROM hr_raw
  UNION ALL SELECT 'date_of_joining' AS column_name, date_of_joining AS v, (regexp_full_match(trim(date_of_joining), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(trim(date_of_joining), '%m/%d/%Y') IS NOT NULL) AS ok FROM hr_raw
)
SELECT column_name, v AS value, count(*) AS rows
FROM cells WHERE v IS NOT NULL AND NOT coalesce(ok, false)
GROUP BY 1, 2
