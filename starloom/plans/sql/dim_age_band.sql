SELECT CAST(k AS BIGINT) AS age_band_key, age_band, CAST(lo AS INTEGER) AS age_min, CAST(hi AS INTEGER) AS age_max
FROM (VALUES (1, 'Até 25 anos', 0, 25), (2, '26 a 35 anos', 26, 35), (3, '36 a 45 anos', 36, 45),
             (4, '46 a 55 anos', 46, 55), (5, '56 a 65 anos', 56, 65), (6, 'Acima de 65', 66, 200)) t(k, age_band, lo, hi)
