-- uses: recent_quakes
SELECT latitude, longitude, magnitude,
  avg(latitude) OVER () AS center_lat, avg(longitude) OVER () AS center_lon
FROM recent_quakes
