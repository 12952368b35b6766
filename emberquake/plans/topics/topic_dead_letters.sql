-- uses: quake_messages, fire_messages
WITH messages AS (
  SELECT *, ['magnitude', 'time', 'longitude', 'latitude', 'depth', 'sig', 'gap', 'rms'] AS numbers
  FROM quake_messages
  UNION ALL BY NAME
  SELECT *, ['latitude', 'longitude', 'brightness', 'scan', 'track'] AS numbers FROM fire_messages)
SELECT topic, msg_partition, msg_offset,
  CASE WHEN doc IS NULL THEN 'malformed'
       WHEN list_has_any([json_type(doc, '$.' || field) FOR field IN numbers],
                         ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'mistyped'
       WHEN coalesce(isnan(latitude) OR isnan(longitude), true) THEN 'no_coordinates'
       WHEN event_time IS NULL THEN 'no_event_time' END AS reason,
  raw_value
FROM messages
WHERE msg_value IS NOT NULL AND reason IS NOT NULL
