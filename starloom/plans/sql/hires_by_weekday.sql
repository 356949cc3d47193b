WITH {{staged}}
SELECT CAST(isodow(c_hire) AS INTEGER) AS iso_weekday, dayname(c_hire) AS weekday_name,
  isodow(c_hire) IN (6, 7) AS is_weekend, count(*) AS hires,
  CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS avg_salary
FROM loaded GROUP BY 1, 2, 3
