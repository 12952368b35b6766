-- uses: fire_messages AS spots, geocoded
SELECT country, date_trunc('hour', acquired_at) AS hour_start, count(*) AS fire_count,
  count(*) FILTER (confidence = 'nominal') AS alert_count
FROM geocoded
WHERE isfinite(latitude) AND isfinite(longitude) AND acquired_at IS NOT NULL
GROUP BY ALL
