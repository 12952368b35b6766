-- uses: archived_events AS spots, geocoded
SELECT country, event_time::DATE AS event_date,
  count(*) FILTER (hazard = 'quake') AS quake_count,
  count(*) FILTER (magnitude > 3.5) AS quake_alerts,
  max(magnitude) AS max_magnitude,
  count(*) FILTER (hazard = 'fire') AS fire_count,
  count(*) FILTER (confidence = 'nominal') AS fire_alerts
FROM geocoded
WHERE isfinite(latitude) AND isfinite(longitude) AND event_time IS NOT NULL
GROUP BY ALL
