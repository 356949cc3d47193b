WITH {{staged}},
locations AS (
  SELECT DISTINCT c_city AS city, c_state AS state FROM clean
  WHERE c_city IS NOT NULL AND c_state IS NOT NULL
),
groups AS (
  SELECT lower(city) AS city_folded, state, count(DISTINCT city) AS spellings
  FROM locations GROUP BY 1, 2 HAVING count(DISTINCT city) > 1
)
SELECT g.city_folded, g.state, g.spellings,
  (SELECT count(*) FROM loaded l WHERE lower(l.c_city) = g.city_folded AND l.c_state = g.state) AS fact_rows
FROM groups g
