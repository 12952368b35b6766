-- uses: archived_quakes
WITH windows AS (
  SELECT region, magnitude,
    time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
      AS window_start
  FROM archived_quakes
  WHERE event_time IS NOT NULL AND isfinite(magnitude))
SELECT region, window_start, count(*) AS quake_count, round(avg(magnitude), 9) AS mean_magnitude,
  max(magnitude) AS max_magnitude
FROM windows
GROUP BY ALL
