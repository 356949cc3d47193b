SELECT CAST(k AS BIGINT) AS salary_band_key, salary_band,
  CAST(lo AS DECIMAL(12,2)) AS salary_min, CAST(hi AS DECIMAL(12,2)) AS salary_max
FROM (VALUES (1, 'Até 40k', 0, 40000), (2, '40k a 70k', 40001, 70000), (3, '70k a 100k', 70001, 100000),
             (4, '100k a 150k', 100001, 150000), (5, 'Acima de 150k', 150001, 9999999)) t(k, salary_band, lo, hi)
