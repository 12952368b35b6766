-- Each historical quake once, with its region.
SELECT DISTINCT *,
  isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe,
  CASE WHEN contains(place, ',')
       THEN regexp_replace(split_part(place, ',', -1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
       ELSE 'Unknown' END AS region
FROM quake_history
