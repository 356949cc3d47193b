WITH deliveries AS (
  SELECT file_name, received_at, max(extracted_at) AS extracted_at FROM hr_files GROUP BY 1, 2
),
first_arrivals AS (
  SELECT file_name, min(received_at) AS first_received, max(extracted_at) AS extracted_at
  FROM deliveries GROUP BY 1
),
overtaken AS (
  SELECT d.file_name, d.received_at, count(DISTINCT g.file_name) AS overtaken
  FROM deliveries d JOIN first_arrivals g
    ON g.extracted_at > d.extracted_at AND g.first_received < d.received_at
  GROUP BY 1, 2
),
classified AS (
  SELECT d.file_name, d.extracted_at, d.received_at,
    (epoch_us(d.received_at) - epoch_us(d.extracted_at)) / 3600000000.0 AS lag_hours,
    coalesce(o.overtaken, 0) AS overtaken
  FROM deliveries d LEFT JOIN overtaken o USING (file_name, received_at)
)
SELECT * FROM classified WHERE lag_hours > 24 OR overtaken > 0
