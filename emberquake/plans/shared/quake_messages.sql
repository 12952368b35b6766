-- uses: parsed_messages
SELECT *,
  doc ->> 'id' AS id,
  doc ->> 'place' AS place,
  try_cast((doc -> 'magnitude')::TEXT AS DOUBLE) AS magnitude,
  doc ->> 'magType' AS mag_type,
  if(try_cast((doc -> 'time')::TEXT AS DOUBLE) % 1 = 0,
     try_cast((doc -> 'time')::TEXT AS BIGINT), NULL) AS time_ms,
  doc ->> 'time_str' AS time_str,
  try_cast((doc -> 'longitude')::TEXT AS DOUBLE) AS longitude,
  try_cast((doc -> 'latitude')::TEXT AS DOUBLE) AS latitude,
  try_cast((doc -> 'depth')::TEXT AS DOUBLE) AS depth,
  doc ->> 'tsunami' AS tsunami,
  try_cast((doc -> 'sig')::TEXT AS DOUBLE) AS sig,
  doc ->> 'type' AS event_type,
  doc ->> 'status' AS status,
  try_cast((doc -> 'gap')::TEXT AS DOUBLE) AS gap,
  try_cast((doc -> 'rms')::TEXT AS DOUBLE) AS rms,
  CASE WHEN regexp_full_match(time_str, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
       THEN try_cast(regexp_replace(time_str, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
  END AS event_time
FROM parsed_messages
WHERE topic = 'earthquakes'
