-- uses: alerting_quakes
WITH pairs AS (
  SELECT place_id, cc, id, magnitude,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(q.latitude - p.lat) / 2), 2)
        + cos(radians(q.latitude)) * cos(radians(p.lat))
          * pow(sin(radians(q.longitude - p.lon) / 2), 2)))) AS km
  FROM alerting_quakes q JOIN places p ON p.lat BETWEEN q.latitude - 1 AND q.latitude + 1)
SELECT place_id, cc AS country, count(DISTINCT id) AS quake_count,
  max(magnitude) AS max_magnitude, min(km) AS nearest_km
FROM pairs
WHERE km <= 100
GROUP BY place_id, cc
