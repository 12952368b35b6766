-- uses: acquired_fires AS spots, geocoded
SELECT latitude, longitude, count(*) AS detection_count, place_id, country,
  sqrt(squared_distance) AS distance_deg
FROM geocoded
WHERE isfinite(latitude) AND isfinite(longitude)
GROUP BY ALL
