WITH quakes AS (
  SELECT floor(latitude / 5)::INT AS cell_lat, floor(longitude / 5)::INT AS cell_lon,
    event_time::DATE AS event_date, count(*) AS quake_alerts, max(magnitude) AS max_magnitude
  FROM quake_archive
  WHERE isfinite(magnitude) AND magnitude > 3.5
    AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
  GROUP BY ALL),
fires AS (
  SELECT floor(latitude / 5)::INT AS cell_lat, floor(longitude / 5)::INT AS cell_lon,
    event_time::DATE AS event_date, count(*) AS fire_alerts
  FROM fire_archive
  WHERE confidence = 'nominal'
    AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
  GROUP BY ALL)
SELECT cell_lat, cell_lon, event_date, quake_alerts, fire_alerts, max_magnitude
FROM quakes JOIN fires USING (cell_lat, cell_lon, event_date)
