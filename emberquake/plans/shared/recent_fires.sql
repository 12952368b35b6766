-- The located fires of the current day.
SELECT * FROM fire_archive
WHERE NOT (isnan(latitude) OR isnan(longitude))
  AND event_time > TIMESTAMPTZ '2024-01-29 18:00:00+00'
