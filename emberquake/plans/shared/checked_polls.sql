-- The polls of both feeds, with a reason on those that gave no readable snapshot.
WITH polls AS (
  SELECT 'quake' AS hazard, poll_id, polled_at, http_status, body,
    CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
  FROM quake_polls
  UNION ALL
  SELECT 'fire', poll_id, polled_at, http_status, body,
    list_has_all(split(regexp_split_to_array(body, '\r?\n')[1], ','), ['acq_date', 'acq_time'])
  FROM fire_polls)
SELECT hazard, poll_id, polled_at, http_status,
  CASE WHEN http_status IS NULL THEN 'no_response'
       WHEN http_status <> 200 THEN 'bad_status'
       WHEN coalesce(body, '') = '' THEN 'empty_body'
       WHEN NOT readable THEN 'unreadable' END AS reason
FROM polls
