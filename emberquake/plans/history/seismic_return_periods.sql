-- uses: measured_quakes
SELECT cell_lat, cell_lon, count(*) AS strong_count, count(*) / 10 AS yearly_rate,
  log10(exp(1)) / (avg(magnitude) - 3.5) AS b_value,
  pow(10, 2.5 * b_value) / yearly_rate AS return_years
FROM measured_quakes
WHERE magnitude > 3.5 AND year(event_time) BETWEEN 2014 AND 2023
GROUP BY cell_lat, cell_lon
HAVING strong_count >= 5
