-- uses: fire_messages
SELECT latitude, longitude, brightness, scan, track, nullif(acq_date, '') AS acq_date,
  nullif(acq_time, '') AS acq_time, nullif(satellite, '') AS satellite,
  nullif(confidence, '') AS confidence, nullif(version, '') AS version,
  nullif(fire_type, '') AS fire_type, nullif(daynight, '') AS daynight,
  nullif(location, '') AS location, event_time
FROM fire_messages
