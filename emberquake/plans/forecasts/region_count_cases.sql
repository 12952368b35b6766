-- uses: catalogue
WITH quakes AS (SELECT region, date_trunc('month', event_time)::DATE AS struck_in FROM catalogue),
cases AS (
  SELECT region, make_date(2023, unnest(range(7, 13)), 1) AS month_start
  FROM (SELECT DISTINCT region FROM quakes WHERE struck_in < DATE '2023-07-01'))
SELECT region, month_start, count(*) FILTER (struck_in = month_start) AS observed_count,
  count(*) FILTER (struck_in = DATE '2023-06-01') AS baseline_count
FROM cases JOIN quakes USING (region)
GROUP BY region, month_start
