WITH {{staged}}
SELECT CAST(year(c_hire) AS INTEGER) AS hire_year, CAST(quarter(c_hire) AS INTEGER) AS hire_quarter,
  count(*) AS hires,
  CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS avg_salary
FROM loaded GROUP BY 1, 2 ORDER BY 1, 2
