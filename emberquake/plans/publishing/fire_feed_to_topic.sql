-- uses: published_fires
SELECT product, area, msg_key, poll_id, latitude, longitude, brightness, scan, track, acq_date,
  acq_time, satellite, confidence, version, fire_type, daynight, location
FROM published_fires
