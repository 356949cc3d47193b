SELECT CAST(1 AS BIGINT) AS country_key, 'USA' AS country
