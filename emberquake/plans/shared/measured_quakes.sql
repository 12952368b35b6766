-- uses: catalogue
SELECT *, floor(latitude / 5)::INT AS cell_lat, floor(longitude / 5)::INT AS cell_lon
FROM catalogue
WHERE on_globe AND isfinite(magnitude)
