WITH {{staged}},
per_id AS (SELECT c_state AS state, c_emp_id, count(*) AS n FROM loaded GROUP BY 1, 2)
SELECT state, CAST(sum(n) AS BIGINT) AS fact_rows, count(*) AS employees,
  count(*) FILTER (WHERE n >= 2) AS repeated_ids
FROM per_id GROUP BY 1
