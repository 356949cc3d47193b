WITH {{staged}}
SELECT salary_band, count(*) AS headcount, count(hike_pct) AS with_raise,
  CASE WHEN count(hike_pct) > 0 THEN
    CAST(CAST((2 * CAST(sum(hike_pct) * 100 AS HUGEINT) + count(hike_pct)) // (2 * count(hike_pct)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(9,2))
  END AS avg_raise
FROM loaded GROUP BY 1
