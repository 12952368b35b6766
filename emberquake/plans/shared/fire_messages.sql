-- uses: parsed_messages
SELECT *,
  try_cast((doc -> 'latitude')::TEXT AS DOUBLE) AS latitude,
  try_cast((doc -> 'longitude')::TEXT AS DOUBLE) AS longitude,
  try_cast((doc -> 'brightness')::TEXT AS DOUBLE) AS brightness,
  try_cast((doc -> 'scan')::TEXT AS DOUBLE) AS scan,
  try_cast((doc -> 'track')::TEXT AS DOUBLE) AS track,
  doc ->> 'acq_date' AS acq_date,
  doc ->> 'acq_time' AS acq_time,
  doc ->> 'satellite' AS satellite,
  doc ->> 'confidence' AS confidence,
  doc ->> 'version' AS version,
  doc ->> 'type' AS fire_type,
  doc ->> 'daynight' AS daynight,
  doc ->> 'location' AS location,
  CASE WHEN regexp_full_match(acq_date, '\d{4}-\d\d-\d\d')
       THEN try_cast(acq_date AS DATE)::TIMESTAMPTZ END AS event_time,
  CASE WHEN regexp_full_match(acq_date || ' ' || acq_time, '\d{4}-\d\d-\d\d \d{1,4}')
       THEN try_strptime(
         acq_date || printf(' %02d:%02d', acq_time::INT // 100, acq_time::INT % 100),
         '%Y-%m-%d %H:%M')::TIMESTAMPTZ END AS acquired_at
FROM parsed_messages
WHERE topic = 'wildfires'
