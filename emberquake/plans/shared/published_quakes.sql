-- uses: judged_features
SELECT id, if(json_type(p, '$.place') = 'VARCHAR', p ->> 'place', NULL) AS place,
  try_cast((p -> 'mag')::TEXT AS DOUBLE) AS magnitude,
  if(json_type(p, '$.magType') = 'VARCHAR', p ->> 'magType', NULL) AS mag_type,
  try_cast(p ->> 'time' AS BIGINT) AS time_ms,
  replace(strftime(epoch_ms(nullif(time_ms, 0)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
    AS time_str,
  try_cast(xyz[1] AS DOUBLE) AS longitude, try_cast(xyz[2] AS DOUBLE) AS latitude,
  try_cast(xyz[3] AS DOUBLE) AS depth,
  coalesce(try_cast(p ->> 'tsunami' AS INT)::TEXT, 'None') AS tsunami,
  try_cast((p -> 'sig')::TEXT AS DOUBLE) AS sig,
  if(json_type(p, '$.type') = 'VARCHAR', p ->> 'type', NULL) AS event_type,
  if(json_type(p, '$.status') = 'VARCHAR', p ->> 'status', NULL) AS status,
  try_cast((p -> 'gap')::TEXT AS DOUBLE) AS gap, try_cast((p -> 'rms')::TEXT AS DOUBLE) AS rms
FROM judged_features
WHERE is_new
