WITH {{staged}}
SELECT c_state AS state, c_region AS region, count(*) AS headcount,
  CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS avg_salary,
  min(amount) AS min_salary, max(amount) AS max_salary,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_payroll
FROM loaded GROUP BY c_state, c_region
