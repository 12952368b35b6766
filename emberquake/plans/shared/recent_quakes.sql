-- uses: archived_quakes
SELECT * FROM archived_quakes
WHERE NOT (isnan(magnitude) OR isnan(latitude) OR isnan(longitude))
  AND event_time > TIMESTAMPTZ '2024-01-29 18:00:00+00'
