-- uses: catalogue
WITH fits AS (
  SELECT region, count(*) AS quake_count, avg(depth) AS mean_depth,
    avg(magnitude) AS mean_magnitude,
    corr(depth, magnitude) AS correlation, regr_slope(magnitude, depth) AS slope,
    count(DISTINCT depth) > 1 AND count(DISTINCT magnitude) > 1 AS both_vary
  FROM catalogue
  WHERE isfinite(magnitude) AND isfinite(depth)
  GROUP BY region)
SELECT region, quake_count, mean_depth, mean_magnitude,
  if(both_vary, round(correlation, 9), NULL) AS correlation,
  if(both_vary, round(slope, 9), NULL) AS slope
FROM fits
