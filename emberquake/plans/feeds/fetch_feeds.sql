WITH requests AS (
  SELECT 'quake' AS hazard, poll_id, 'summary/all_hour.geojson' AS request_path,
    if(http_status = 200, body, NULL) AS body
  FROM quake_polls
  UNION ALL
  SELECT 'fire', poll_id, concat_ws('/', product, area, 1, polled_at::DATE),
    if(http_status = 200, body, NULL)
  FROM fire_polls)
SELECT hazard, poll_id, request_path, body IS NOT NULL AS fetched,
  strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM requests
