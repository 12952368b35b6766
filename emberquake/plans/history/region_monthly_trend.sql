-- uses: catalogue
WITH quakes AS (
  SELECT id, region, date_trunc('month', event_time)::DATE AS month_start
  FROM catalogue
  WHERE year(event_time) BETWEEN 2014 AND 2023),
calendar AS (
  SELECT *, unnest(range(DATE '2014-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE
    AS month_start
  FROM (SELECT DISTINCT region FROM quakes))
SELECT region, month_start, count(id) AS quake_count,
  CASE WHEN month_start >= DATE '2014-12-01'
       THEN avg(count(id)) OVER (months ROWS 11 PRECEDING) END AS mean_12m,
  count(id) - lag(count(id), 12) OVER months AS change_12m
FROM calendar LEFT JOIN quakes USING (region, month_start)
GROUP BY region, month_start
WINDOW months AS (PARTITION BY region ORDER BY month_start)
