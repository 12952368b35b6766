-- uses: csv_quakes
SELECT * EXCLUDE (file_path),
  CASE WHEN contains(place, ',')
       THEN regexp_replace(split_part(place, ',', -1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
       ELSE 'Unknown' END AS region
FROM csv_quakes
WHERE magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND event_time > TIMESTAMPTZ '2024-01-29 18:00:00+00'
