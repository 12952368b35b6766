-- uses: recent_quakes, recent_fires
WITH points AS (
  SELECT *, unnest([8, 2, 0.5, 0.125])::DOUBLE AS cell_deg
  FROM (SELECT 'quake' AS hazard, latitude, longitude, magnitude AS weight FROM recent_quakes
        UNION ALL
        SELECT 'fire', latitude, longitude, 1 FROM recent_fires)
  WHERE isfinite(weight)
    AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT hazard, cell_deg, floor(latitude / cell_deg)::INT AS cell_lat,
  floor(longitude / cell_deg)::INT AS cell_lon,
  count(*) AS point_count, round(sum(weight), 6) AS weight
FROM points
GROUP BY ALL
