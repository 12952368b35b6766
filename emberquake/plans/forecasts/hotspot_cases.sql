-- uses: measured_quakes
WITH cells AS (
  SELECT cell_lat, cell_lon, unnest([2021, 2022, 2023]) AS test_year,
    min(event_time) AS known_since,
    coalesce(list(DISTINCT date_trunc('month', event_time)::DATE) FILTER (magnitude > 3.5), [])
      AS hot_months
  FROM measured_quakes
  GROUP BY cell_lat, cell_lon),
months AS (
  SELECT *, make_date(test_year, unnest(range(1, 13)), 1) AS month_start
  FROM cells
  WHERE year(known_since) < test_year)
SELECT cell_lat, cell_lon, month_start, month_start IN hot_months AS observed,
  len([hot FOR hot IN hot_months IF year(hot) >= 2014 AND year(hot) < test_year])
    / (12 * (test_year - 2014)) AS baseline
FROM months
