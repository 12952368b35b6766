-- uses: fire_messages
SELECT latitude, longitude, brightness, scan, track, acq_date, acq_time, satellite, confidence,
  version, fire_type, daynight, location, event_time
FROM fire_messages
WHERE confidence = 'nominal'
