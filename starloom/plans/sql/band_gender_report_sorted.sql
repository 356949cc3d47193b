WITH {{staged}}
SELECT salary_band, gender_label AS gender, count(*) AS headcount,
  CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS avg_salary
FROM loaded GROUP BY 1, 2 ORDER BY salary_band COLLATE "binary", gender COLLATE "binary"
