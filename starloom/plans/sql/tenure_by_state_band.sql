WITH {{staged}}
SELECT c_state AS state, salary_band, count(*) AS headcount,
  CASE WHEN count(tenure_years) > 0 THEN
    CAST(CAST((2 * CAST(sum(tenure_years) * 100 AS HUGEINT) + count(tenure_years)) // (2 * count(tenure_years)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(9,2))
  END AS avg_tenure,
  CASE WHEN count(age_years) > 0 THEN
    CAST(CAST((2 * CAST(sum(age_years) * 100 AS HUGEINT) + count(age_years)) // (2 * count(age_years)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(9,2))
  END AS avg_age
FROM loaded GROUP BY 1, 2
