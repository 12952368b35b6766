-- uses: checked_polls, judged_features, polled_lines, fresh_polled_lines, published_fires
WITH quakes AS (
  SELECT 'quake' AS hazard, poll_id, count(*) AS fetched, count(*) FILTER (NOT valid) AS invalid,
    0 AS stale, count(*) FILTER (is_new) AS sent, 0 AS held
  FROM judged_features GROUP BY poll_id),
fates AS (
  SELECT l.poll_id, count(DISTINCT msg_key) FILTER (p.poll_id = l.poll_id) AS sent,
    count(DISTINCT msg_key) FILTER (
      p.poll_id IS NULL OR (p.polled_at, p.poll_id) > (l.polled_at, l.poll_id)) AS held
  FROM fresh_polled_lines l LEFT JOIN published_fires p USING (product, area, msg_key)
  GROUP BY l.poll_id),
fires AS (
  SELECT 'fire', poll_id, count(*), count(*) FILTER (NOT fits OR acquired_at IS NULL),
    count(*) FILTER (fits AND acquired_at < polled_at - INTERVAL 2 HOUR),
    coalesce(any_value(sent), 0), coalesce(any_value(held), 0)
  FROM polled_lines LEFT JOIN fates USING (poll_id) GROUP BY poll_id)
SELECT hazard, poll_id, polled_at, coalesce(reason, 'ok') AS outcome,
  coalesce(fetched, 0) AS fetched_count, coalesce(invalid, 0) AS invalid_count,
  coalesce(stale, 0) AS stale_count, coalesce(sent, 0) AS new_count,
  coalesce(fetched - invalid - stale - sent - held, 0) AS repeated_count,
  coalesce(held, 0) AS held_count
FROM checked_polls LEFT JOIN (FROM quakes UNION ALL FROM fires) USING (hazard, poll_id)
