-- uses: polled_features
SELECT poll_id, seq, polled_at, feature ->> 'id' AS id,
  coalesce(json_type(feature, '$.properties') = 'OBJECT', false) AS has_properties,
  feature ->> '$.properties.place' AS place,
  try_cast(feature ->> '$.properties.mag' AS DOUBLE) AS mag,
  feature ->> '$.properties.status' AS status,
  feature ->> '$.properties.time' AS time_text,
  try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[]) AS coordinates
FROM polled_features
