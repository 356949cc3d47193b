WITH {{staged}}
SELECT c_city AS city, c_state AS state,
  count(DISTINCT c_region) + max(CASE WHEN c_region IS NULL THEN 1 ELSE 0 END) AS regions
FROM clean WHERE c_city IS NOT NULL AND c_state IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT c_region) + max(CASE WHEN c_region IS NULL THEN 1 ELSE 0 END) > 1
