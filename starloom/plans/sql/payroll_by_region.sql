WITH {{staged}}
SELECT c_region AS region, count(*) AS headcount, count(DISTINCT c_state) AS states,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_payroll,
  CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS avg_salary
FROM loaded GROUP BY 1
