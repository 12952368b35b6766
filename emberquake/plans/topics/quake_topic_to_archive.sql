-- uses: quake_messages
SELECT nullif(id, '') AS id, nullif(place, '') AS place, magnitude,
  nullif(mag_type, '') AS mag_type, time_ms, nullif(time_str, '') AS time_str, longitude,
  latitude, depth, nullif(tsunami, '') AS tsunami, sig, nullif(event_type, '') AS event_type,
  nullif(status, '') AS status, gap, rms, event_time
FROM quake_messages
