-- uses: stored_lines, published_stored_lines
WITH detections AS (
  SELECT product, area, l.acq_date, msg_key,
    bool_or(l.fresh) AS fresh, count(p.poll_id) > 0 AS published
  FROM stored_lines l LEFT JOIN published_stored_lines p USING (product, area, msg_key)
  WHERE l.acquired_at IS NOT NULL
  GROUP BY ALL)
SELECT product, area, acq_date, count(*) AS detection_count,
  count(*) FILTER (published) AS published_count,
  count(*) FILTER (fresh AND NOT published) AS capped_count,
  count(*) FILTER (NOT fresh) AS stale_count
FROM detections
GROUP BY ALL
