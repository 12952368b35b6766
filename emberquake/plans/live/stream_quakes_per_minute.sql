-- uses: quake_messages
SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS quake_count,
  count(*) FILTER (magnitude > 3.5) AS alert_count
FROM quake_messages
WHERE event_time IS NOT NULL AND NOT (isnan(magnitude) OR isnan(latitude) OR isnan(longitude))
GROUP BY minute_start
