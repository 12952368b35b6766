-- uses: checked_features
SELECT poll_id, polled_at, count(*) AS fetched_count, count(reason) AS invalid_count,
  count(*) FILTER (reason IS NULL AND sighting = 1) AS new_count,
  count(*) FILTER (reason IS NULL AND sighting > 1) AS repeated_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, reason ORDER BY feed_no) AS sighting
  FROM checked_features)
GROUP BY poll_id, polled_at
