-- uses: stored_lines
SELECT msg_key, poll_id, seq, acquired_at,
  if(isnan(bright_ti4), NULL, bright_ti4) AS brightness, confidence
FROM stored_lines
WHERE fresh
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY polled_at, poll_id, seq) = 1
