-- The features of every readable quake snapshot, as JSON.
SELECT poll_id, polled_at, generate_subscripts(features, 1) - 1 AS seq, unnest(features) AS feature
FROM (
  SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.features[*]') END AS features
  FROM quake_polls WHERE http_status = 200)
