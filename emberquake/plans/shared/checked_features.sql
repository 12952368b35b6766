-- The stored features with the reason why they are invalid, and their revisable values.
SELECT poll_id, seq, polled_at, id, properties.status, properties.time_ms,
  if(isnan(properties.mag), NULL, properties.mag) AS magnitude,
  if(isnan(geometry.coordinates[3]), NULL, geometry.coordinates[3]) AS depth,
  row_number() OVER (ORDER BY polled_at, poll_id, seq) AS feed_no,
  CASE WHEN id IS NULL THEN 'no_id'
       WHEN properties IS NULL THEN 'no_properties'
       WHEN geometry IS NULL THEN 'no_geometry'
       WHEN coalesce(len(geometry.coordinates), 0) < 3 THEN 'few_coordinates'
       WHEN NOT regexp_full_match(properties.time_ms, '-?\d+') THEN 'bad_time' END AS reason
FROM quake_features
