SELECT event_time::DATE AS day, floor(latitude * 16)::INT AS cell_lat,
  floor(if(longitude = 180, -180, longitude) * 16)::INT AS cell_lon, count(*) AS detection_count
FROM fire_archive
WHERE event_time IS NOT NULL
  AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
