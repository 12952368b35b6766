-- uses: recent_quakes
WITH depths AS (SELECT depth::DECIMAL(18, 9) AS depth FROM recent_quakes WHERE isfinite(depth)),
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
SELECT (bin_no * width)::DOUBLE AS bin_start, ((bin_no + 1) * width)::DOUBLE AS bin_end,
  count(*) AS quake_count
FROM binned
GROUP BY ALL
