-- uses: quake_messages
SELECT id, place, magnitude, mag_type, time_ms, time_str, longitude, latitude, depth, tsunami,
  sig, event_type, status, gap, rms, event_time
FROM quake_messages
WHERE magnitude > 3.5 AND NOT isnan(magnitude)
