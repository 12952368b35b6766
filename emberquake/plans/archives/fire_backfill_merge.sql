-- uses: stored_lines, acquired_fires
SELECT acq_date, acq_time::TEXT AS acq_time, latitude, longitude, bright_ti4 AS brightness,
  satellite, confidence, array_to_string(split(msg_key, '_')[3:], ',') AS location,
  date_trunc('day', acquired_at) AS event_time
FROM stored_lines ANTI JOIN acquired_fires USING (acquired_at, latitude, longitude)
WHERE acquired_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY polled_at, poll_id, seq) = 1
