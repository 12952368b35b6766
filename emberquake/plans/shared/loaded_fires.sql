-- uses: csv_fires AS spots, geocoded
SELECT * EXCLUDE (file_path, squared_distance, place_id)
FROM geocoded
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND event_time > TIMESTAMPTZ '2024-01-29 18:00:00+00'
