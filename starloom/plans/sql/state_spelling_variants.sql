SELECT state AS raw_state, nullif(upper(trim(state)), '') AS state, count(*) AS rows
FROM hr_raw WHERE state IS NOT NULL GROUP BY 1
