-- uses: recent_quakes, recent_fires
SELECT hazard, avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM (SELECT 'quake' AS hazard, latitude, longitude FROM recent_quakes
      UNION ALL
      SELECT 'fire', latitude, longitude FROM recent_fires)
GROUP BY hazard
