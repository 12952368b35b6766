-- uses: loaded_quakes, loaded_fires
WITH depths AS (SELECT depth::DECIMAL(18, 9) AS depth FROM loaded_quakes WHERE isfinite(depth)),
extent AS (
  SELECT min(depth) AS low, max(depth) AS high,
    coalesce(nullif(high - low, 0), nullif(abs(low), 0), 1) AS span
  FROM depths),
steps AS (
  SELECT unnest([pow(10, n), 2 * pow(10, n), 5 * pow(10, n)])::DECIMAL(18, 9) AS step
  FROM range(-6, 7) AS powers(n)),
bins AS (
  SELECT width, greatest(floor(round(low / width, 9)), ceil(round(high / width, 9)) - 1) AS last_bin
  FROM (SELECT *, (SELECT min(step) FROM steps WHERE span <= 30 * step) AS width FROM extent)),
binned AS (
  SELECT (SELECT width FROM bins) AS width,
    least(floor(round(depth / (SELECT width FROM bins), 9)), (SELECT last_bin FROM bins))::BIGINT
      AS bin_no
  FROM depths)
SELECT 'quake_heat_map' AS view_name, 'points' AS item, count(*) AS event_count FROM loaded_quakes
UNION ALL
SELECT 'fire_heat_map', 'points', count(*) FROM loaded_fires
UNION ALL
SELECT 'magnitude_vs_depth', 'points', count(depth) FROM loaded_quakes
UNION ALL
SELECT 'magnitude_histogram', format('({}, {}]', low, high), count(magnitude)
FROM (VALUES (-1, 1), (1, 2), (2, 3), (3, 4), (4, 5)) AS ranges(low, high)
LEFT JOIN loaded_quakes ON magnitude > low AND magnitude <= high
GROUP BY low, high
UNION ALL
SELECT 'quakes_per_minute', strftime(event_time, '%Y-%m-%d %H:%M'), count(*)
FROM loaded_quakes GROUP BY ALL
UNION ALL
(SELECT 'top_quake_regions', region, count(*) FROM loaded_quakes
 GROUP BY region ORDER BY count(*) DESC, region LIMIT 10)
UNION ALL
(SELECT 'top_fire_countries', country, count(*) FROM loaded_fires
 GROUP BY country ORDER BY count(*) DESC, country LIMIT 10)
UNION ALL
SELECT 'depth_histogram', regexp_replace((bin_no * width)::TEXT, '\.?0*$', ''), count(*)
FROM binned GROUP BY ALL
