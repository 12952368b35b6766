-- uses: polled_lines
SELECT poll_id, seq, latitude, longitude, brightness, scan, track, acquired_at, satellite,
  confidence, version, fire_type, daynight
FROM polled_lines
WHERE fits
