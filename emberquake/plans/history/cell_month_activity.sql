-- uses: measured_quakes
WITH months AS (
  SELECT cell_lat, cell_lon, date_trunc('month', event_time)::DATE AS month_start,
    count(*) AS quakes, count(*) FILTER (magnitude > 3.5) AS strong
  FROM measured_quakes
  WHERE year(event_time) BETWEEN 2014 AND 2023
  GROUP BY ALL),
calendar AS (
  SELECT *, unnest(range(DATE '2015-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE
    AS month_start
  FROM (SELECT DISTINCT cell_lat, cell_lon FROM months)),
around AS (
  SELECT c.*, quakes, strong, date_diff('month', m.month_start, c.month_start) AS age,
    m.cell_lat = c.cell_lat AND m.cell_lon = c.cell_lon AS own
  FROM calendar c
  JOIN (SELECT *, cell_lat + unnest([-1, 0, 1]) AS near_lat FROM months) m
    ON near_lat = c.cell_lat AND abs(m.cell_lon - c.cell_lon) <= 1)
SELECT cell_lat, cell_lon, month_start,
  sum(if(own AND age = 0, strong, 0))::BIGINT AS strong_count,
  sum(if(own AND age = 1, quakes, 0))::BIGINT AS prev_1m,
  sum(if(own AND age BETWEEN 1 AND 3, quakes, 0))::BIGINT AS prev_3m,
  sum(if(own AND age BETWEEN 1 AND 12, quakes, 0))::BIGINT AS prev_12m,
  sum(if(NOT own AND age = 1, quakes, 0))::BIGINT AS neighbours_prev_1m,
  (min(age) FILTER (own AND age > 0 AND strong > 0))::INT AS months_since_strong
FROM around
GROUP BY ALL
