WITH fires AS (
  SELECT floor(latitude * 16)::INT AS cell_lat, floor(longitude * 16)::INT AS cell_lon,
    event_time::DATE AS day, brightness,
    day - dense_rank() OVER (PARTITION BY cell_lat, cell_lon ORDER BY day)::INT AS streak
  FROM fire_archive
  WHERE event_time IS NOT NULL
    AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT cell_lat, cell_lon, min(day) AS first_date, max(day) AS last_date,
  count(DISTINCT day)::INT AS day_count, count(*) AS detection_count,
  max(brightness) FILTER (isfinite(brightness)) AS max_brightness
FROM fires
GROUP BY cell_lat, cell_lon, streak
HAVING day_count >= 3
