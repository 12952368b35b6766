-- uses: stored_lines
SELECT poll_id, seq, msg_key, latitude, longitude, bright_ti4 AS brightness, scan, track, acq_date,
  acq_time::TEXT AS acq_time, satellite, confidence, version, fire_type, daynight,
  array_to_string(split(msg_key, '_')[3:], ',') AS location
FROM stored_lines
WHERE fresh
