WITH {{staged}}
SELECT c_state AS state, gender_label AS gender, age_band, salary_band, CAST(year(c_hire) AS INTEGER) AS hire_year,
  count(*) AS headcount, count(DISTINCT c_emp_id) AS employees,
  CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS avg_salary,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_payroll
FROM loaded GROUP BY CUBE (1, 2, 3, 4, 5)
