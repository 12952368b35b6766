-- uses: recent_fires
SELECT latitude, longitude,
  avg(latitude) OVER () AS center_lat, avg(longitude) OVER () AS center_lon
FROM recent_fires
