-- uses: checked_features
SELECT poll_id, seq, polled_at, id, magnitude
FROM checked_features
WHERE reason IS NULL
QUALIFY coalesce(
  polled_at > lag(polled_at) OVER (PARTITION BY id ORDER BY feed_no) + INTERVAL 2 HOUR, true)
