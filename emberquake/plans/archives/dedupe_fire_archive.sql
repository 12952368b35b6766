SELECT acq_date, acq_time, latitude, longitude,
  if(isnan(brightness), NULL, brightness) AS brightness, satellite,
  confidence, count(*) OVER detection AS copies
FROM fire_archive
WHERE acq_date IS NOT NULL AND acq_time IS NOT NULL AND NOT (isnan(latitude) OR isnan(longitude))
WINDOW detection AS (PARTITION BY acq_date, acq_time, latitude, longitude)
QUALIFY row_number() OVER (
  detection ORDER BY if(isnan(brightness), NULL, brightness) DESC, satellite, confidence) = 1
