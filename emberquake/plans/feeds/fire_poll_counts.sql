-- uses: stored_lines, published_stored_lines
SELECT product, area, l.polled_at, l.poll_id,
  count(*) AS fetched_count,
  count(*) FILTER (l.fresh) AS fresh_count,
  count(DISTINCT msg_key) FILTER (p.polled_at = l.polled_at AND p.poll_id = l.poll_id)
    AS published_count,
  count(DISTINCT msg_key) FILTER (
    l.fresh AND (p.poll_id IS NULL OR (p.polled_at, p.poll_id) > (l.polled_at, l.poll_id)))
    AS deferred_count
FROM stored_lines l LEFT JOIN published_stored_lines p USING (product, area, msg_key)
GROUP BY ALL
