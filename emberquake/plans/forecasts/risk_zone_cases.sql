-- uses: measured_quakes
SELECT cell_lat, cell_lon,
  count(*) FILTER (magnitude > 3.5 AND year(event_time) BETWEEN 2021 AND 2023) AS observed_count,
  count(*) FILTER (magnitude > 3.5 AND year(event_time) BETWEEN 2018 AND 2020) AS baseline_count
FROM measured_quakes
GROUP BY cell_lat, cell_lon
HAVING year(min(event_time)) < 2021
