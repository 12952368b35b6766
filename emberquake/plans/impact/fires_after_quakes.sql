-- uses: alerting_quakes, acquired_fires
WITH fires AS (
  SELECT * FROM acquired_fires
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180),
matches AS (
  SELECT id, acquired_at, (acquired_at, f.latitude, f.longitude) AS detection,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(q.latitude - f.latitude) / 2), 2)
        + cos(radians(q.latitude)) * cos(radians(f.latitude))
          * pow(sin(radians(q.longitude - f.longitude) / 2), 2)))) AS km
  FROM alerting_quakes q
  JOIN fires f ON f.latitude BETWEEN q.latitude - 1 AND q.latitude + 1
  WHERE km <= 100 AND epoch_us(acquired_at) - epoch_us(q.event_time) BETWEEN 1 AND 48 * 3600e6)
SELECT id, count(DISTINCT detection) AS fire_count, min(acquired_at) AS first_fire_at,
  min(km) AS nearest_km
FROM (SELECT DISTINCT id FROM alerting_quakes WHERE event_time IS NOT NULL)
LEFT JOIN matches USING (id)
GROUP BY id
