-- The quake archive with each row's region.
SELECT *,
  CASE WHEN contains(place, ',')
       THEN regexp_replace(split_part(place, ',', -1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
       ELSE 'Unknown' END AS region
FROM quake_archive
