WITH quakes AS (
  SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, event_time, magnitude,
    event_time > lag(event_time) OVER (PARTITION BY cell_lat, cell_lon ORDER BY event_time)
      + INTERVAL 6 HOUR AS after_pause
  FROM quake_archive
  WHERE event_time IS NOT NULL AND isfinite(magnitude)
    AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180),
runs AS (
  SELECT *,
    count(*) FILTER (after_pause) OVER (PARTITION BY cell_lat, cell_lon ORDER BY event_time) AS run
  FROM quakes)
SELECT cell_lat, cell_lon, min(event_time) AS first_event, max(event_time) AS last_event,
  count(*) AS quake_count, max(magnitude) AS max_magnitude
FROM runs
GROUP BY cell_lat, cell_lon, run
HAVING quake_count >= 3
