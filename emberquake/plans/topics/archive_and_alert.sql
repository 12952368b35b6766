-- uses: quake_messages, fire_messages
SELECT 'quake_archive' AS sink, count(*) AS row_count, count(event_time) AS timed_count,
  min(event_time) AS first_event, max(event_time) AS last_event
FROM quake_messages
UNION ALL
SELECT 'quake_alerts', count(*), count(event_time), min(event_time), max(event_time)
FROM quake_messages WHERE magnitude > 3.5 AND NOT isnan(magnitude)
UNION ALL
SELECT 'fire_archive', count(*), count(event_time), min(event_time), max(event_time)
FROM fire_messages
UNION ALL
SELECT 'fire_alerts', count(*), count(event_time), min(event_time), max(event_time)
FROM fire_messages WHERE confidence = 'nominal'
