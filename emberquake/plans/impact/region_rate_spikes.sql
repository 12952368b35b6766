-- uses: archived_quakes
WITH hours AS (
  SELECT region, date_trunc('hour', event_time) AS hour_start, count(DISTINCT id) AS quake_count
  FROM archived_quakes
  WHERE id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY ALL)
SELECT h.region, h.hour_start, h.quake_count,
  coalesce(sum(p.quake_count), 0)::BIGINT AS previous_day_count
FROM hours h
LEFT JOIN hours p ON p.region = h.region
  AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR AND p.hour_start < h.hour_start
GROUP BY h.region, h.hour_start, h.quake_count
HAVING h.quake_count >= 3 AND 8 * h.quake_count > previous_day_count
