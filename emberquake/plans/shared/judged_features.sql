-- uses: polled_features
SELECT poll_id, feature ->> 'id' AS id, feature -> 'properties' AS p,
  json_extract(feature, '$.geometry.coordinates[*]')::TEXT[] AS xyz,
  coalesce(id IS NOT NULL AND json_type(p) = 'OBJECT' AND len(xyz) >= 3
    AND coalesce(json_type(p, '$.time'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT'), false) AS valid,
  valid AND row_number() OVER (PARTITION BY id, valid ORDER BY polled_at, poll_id, seq) = 1 AS is_new
FROM polled_features
