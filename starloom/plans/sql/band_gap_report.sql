WITH {{staged}},
bands(measure, lo, hi) AS (
  SELECT 'age', lo, hi FROM age_bands UNION ALL SELECT 'salary', lo, hi FROM salary_bands
),
values_seen AS (
  SELECT 'age' AS measure, c_age AS value, emp_id FROM clean WHERE c_age IS NOT NULL
  UNION ALL
  SELECT 'salary', c_salary, emp_id FROM clean WHERE c_salary IS NOT NULL
)
SELECT v.measure, CAST(v.value AS DECIMAL(38,18)) AS value,
  CAST((SELECT max(b.hi) FROM bands b WHERE b.measure = v.measure AND b.hi < v.value) AS DECIMAL(12,2)) AS lower_bound,
  CAST((SELECT min(b.lo) FROM bands b WHERE b.measure = v.measure AND b.lo > v.value) AS DECIMAL(12,2)) AS upper_bound,
  v.emp_id
FROM values_seen v
WHERE NOT EXISTS (SELECT 1 FROM bands b WHERE b.measure = v.measure AND v.value BETWEEN b.lo AND b.hi)
