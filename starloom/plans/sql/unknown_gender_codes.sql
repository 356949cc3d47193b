SELECT gender AS raw_gender, coalesce(nullif(upper(trim(gender)), ''), 'U') AS code, count(*) AS row_count
FROM hr_raw WHERE coalesce(nullif(upper(trim(gender)), ''), 'U') NOT IN ('M', 'F', 'U') GROUP BY 1, 2
