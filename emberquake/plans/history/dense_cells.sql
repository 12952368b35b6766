-- uses: catalogue
SELECT floor(latitude * 2)::INT AS cell_lat,
  floor(if(longitude = 180, -180, longitude) * 2)::INT AS cell_lon, count(*) AS quake_count
FROM catalogue
WHERE on_globe
GROUP BY ALL
HAVING count(*) >= 3
