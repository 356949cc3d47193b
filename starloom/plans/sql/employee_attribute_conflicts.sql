WITH {{staged}},
ids AS (SELECT * FROM clean WHERE emp_id IS NOT NULL AND c_emp_id IS NOT NULL),
cells AS (
  SELECT c_emp_id AS emp_id, 'name_prefix' AS attribute, trim(name_prefix) AS cmp,
         CAST(NULL AS DECIMAL(38,18)) AS num, trim(name_prefix) AS text FROM ids
  UNION ALL SELECT c_emp_id, 'first_name', trim(first_name), NULL, trim(first_name) FROM ids
  UNION ALL SELECT c_emp_id, 'last_name', trim(last_name), NULL, trim(last_name) FROM ids
  UNION ALL SELECT c_emp_id, 'email', lower(trim(email)), NULL, lower(trim(email)) FROM ids
  UNION ALL SELECT c_emp_id, 'ssn', trim(ssn), NULL, trim(ssn) FROM ids
  UNION ALL SELECT c_emp_id, 'last_hike_pct', CAST(c_hike AS VARCHAR), c_hike,
                   CAST(CAST(c_hike AS DECIMAL(5,2)) AS VARCHAR) FROM ids
  UNION ALL SELECT c_emp_id, 'salary', CAST(c_salary AS VARCHAR), c_salary, trim(salary) FROM ids
)
SELECT emp_id, attribute, count(DISTINCT cmp) AS distinct_values,
  CASE WHEN attribute IN ('last_hike_pct', 'salary') THEN arg_min(text, num) ELSE min(cmp) END AS kept
FROM cells WHERE cmp IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT cmp) > 1
