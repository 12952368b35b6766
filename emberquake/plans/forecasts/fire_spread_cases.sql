WITH burning AS (
  SELECT DISTINCT event_time::DATE AS forecast_date, floor(latitude * 4)::INT AS cell_lat,
    floor(longitude * 4)::INT AS cell_lon, true AS burns
  FROM fire_archive
  WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180),
cases AS (
  SELECT DISTINCT b.forecast_date + 1 AS forecast_date, b.cell_lat + north AS cell_lat,
    b.cell_lon + east AS cell_lon
  FROM burning b, range(-1, 2) n(north), range(-1, 2) e(east)
  WHERE b.forecast_date IN (DATE '2024-01-27', DATE '2024-01-28'))
SELECT forecast_date, cell_lat, cell_lon, coalesce(burns, false) AS observed
FROM cases LEFT JOIN burning USING (forecast_date, cell_lat, cell_lon)
