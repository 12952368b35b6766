-- uses: published_quakes
SELECT
  CASE WHEN contains(place, ',')
       THEN regexp_replace(split_part(place, ',', -1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
       ELSE 'Unknown' END AS region,
  count(*) AS quake_count, count(*) FILTER (magnitude > 3.5) AS alert_count,
  max(magnitude) AS max_magnitude
FROM published_quakes
WHERE magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND time_ms > epoch_ms(TIMESTAMPTZ '2024-01-29 18:00:00+00')
GROUP BY region
