WITH per_file AS (
  SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received,
    max(received_at) AS last_received, count(*) AS n_rows
  FROM hr_files GROUP BY 1
),
distinct_rows AS (SELECT file_name, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM hr_files) GROUP BY 1),
coverage AS (
  SELECT file_name, min(present_in) AS min_present FROM (
    SELECT file_name, line_no, line, count(DISTINCT received_at) AS present_in FROM hr_files GROUP BY 1, 2, 3
  ) GROUP BY 1
)
SELECT p.file_name, p.deliveries, p.first_received, p.last_received,
  c.min_present = p.deliveries AS identical, p.n_rows - d.n_distinct AS repeated_rows
FROM per_file p JOIN distinct_rows d USING (file_name) JOIN coverage c USING (file_name)
WHERE p.deliveries >= 2 OR p.n_rows - d.n_distinct > 0
