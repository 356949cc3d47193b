WITH cells AS (
  SELECT 1 AS column_position, 'emp_id' AS column_name, emp_id AS v FROM hr_raw
  UNION ALL SELECT 2 AS column_position, 'name_prefix' AS column_name, name_prefix AS v FROM hr_raw
  UNION ALL SELECT 3 AS column_position, 'first_name' AS column_name, first_name AS v FROM hr_raw
  UNION ALL SELECT 4 AS column_position, 'middle_initial' AS column_name, middle_initial AS v FROM hr_raw
  UNION ALL SELECT 5 AS column_position, 'last_name' AS column_name, last_name AS v FROM hr_raw
  UNION ALL SELECT 6 AS column_position, 'gender' AS column_name, gender AS v FROM hr_raw
  UNION ALL SELECT 7 AS column_position, 'email' AS column_name, email AS v FROM hr_raw
  UNION ALL SELECT 8 AS column_position, 'fathers_name' AS column_name, fathers_name AS v FROM hr_raw
  UNION ALL SELECT 9 AS column_position, 'mothers_name' AS column_name, mothers_name AS v FROM hr_raw
  UNION ALL SELECT 10 AS column_position, 'mothers_maiden_name' AS column_name, mothers_maiden_name AS v FROM hr_raw
  UNION ALL SELECT 11 AS column_position, 'date_of_birth' AS column_name, date_of_birth AS v FROM hr_raw
  UNION ALL SELECT 12 AS column_position, 'time_of_birth' AS column_name, time_of_birth AS v FROM hr_raw
  UNION ALL SELECT 13 AS column_position, 'age_in_yrs' AS column_name, age_in_yrs AS v FROM hr_raw
  UNION ALL SELECT 14 AS column_position, 'weight_in_kgs' AS column_name, weight_in_kgs AS v FROM hr_raw
  UNION ALL SELECT 15 AS column_position, 'date_of_joining' AS column_name, date_of_joining AS v FROM hr_raw
  UNION ALL SELECT 16 AS column_position, 'quarter_of_joining' AS column_name, quarter_of_joining AS v FROM hr_raw
  UNION ALL SELECT 17 AS column_position, 'half_of_joining' AS column_name, half_of_joining AS v FROM hr_raw
  UNION ALL SELECT 18 AS column_position, 'year_of_joining' AS column_name, year_of_joining AS v FROM hr_raw
  UNION ALL SELECT 19 AS column_position, 'month_of_joining' AS column_name, month_of_joining AS v FROM hr_raw
  UNION ALL SELECT 20 AS column_position, 'month_name_of_joining' AS column_name, month_name_of_joining AS v FROM hr_raw
  UNION ALL SELECT 21 AS column_position, 'short_month' AS column_name, short_month AS v FROM hr_raw
  UNION ALL SELECT 22 AS column_position, 'day_of_joining' AS column_name, day_of_joining AS v FROM hr_raw
  UNION ALL SELECT 23 AS column_position, 'dow_of_joining' AS column_name, dow_of_joining AS v FROM hr_raw
  UNION ALL SELECT 24 AS column_position, 'short_dow' AS column_name, short_dow AS v FROM hr_raw
  UNION ALL SELECT 25 AS column_position, 'age_in_company' AS column_name, age_in_company AS v FROM hr_raw
  UNION ALL SELECT 26 AS column_position, 'salary' AS column_name, salary AS v FROM hr_raw
  UNION ALL SELECT 27 AS column_position, 'last_hike_percent' AS column_name, last_hike_percent AS v FROM hr_raw
  UNION ALL SELECT 28 AS column_position, 'ssn' AS column_name, ssn AS v FROM hr_raw
  UNION ALL SELECT 29 AS column_position, 'phone' AS column_name, phone AS v FROM hr_raw
  UNION ALL SELECT 30 AS column_position, 'place_name' AS column_name, place_name AS v FROM hr_raw
  UNION ALL SELECT 31 AS column_position, 'county' AS column_name, county AS v FROM hr_raw
  UNION ALL SELECT 32 AS column_position, 'city' AS column_name, city AS v FROM hr_raw
  UNION ALL SELECT 33 AS column_position, 'state' AS column_name, state AS v FROM hr_raw
  UNION ALL SELECT 34 AS column_position, 'zip' AS column_name, zip AS v FROM hr_raw
  UNION ALL SELECT 35 AS column_position, 'region' AS column_name, region AS v FROM hr_raw
  UNION ALL SELECT 36 AS column_position, 'user_name' AS column_name, user_name AS v FROM hr_raw
  UNION ALL SELECT 37 AS column_position, 'password' AS column_name, password AS v FROM hr_raw
)
SELECT CAST(column_position AS INTEGER) AS column_position, column_name,
  count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE trim(v) = '') AS blanks,
  count(DISTINCT v) AS distinct_values,
  CAST(max(length(v)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE v LIKE ' %' OR v LIKE '% ') AS untrimmed
FROM cells
GROUP BY 1, 2
