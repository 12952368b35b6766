WITH polls AS (
  SELECT hazard, poller, polled_at, look_back,
    coalesce(http_status = 200 AND body <> '', false) AS succeeded
  FROM (SELECT 'quake' AS hazard, 3600 AS look_back, * FROM quake_polls
        UNION ALL BY NAME
        SELECT 'fire' AS hazard, 7200 AS look_back, product || '/' || area AS poller, *
        FROM fire_polls)),
gaps AS (
  SELECT hazard, poller,
    lag(polled_at) OVER (PARTITION BY hazard, poller ORDER BY polled_at) AS gap_start,
    polled_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 - look_back AS blind_seconds
  FROM polls WHERE succeeded)
SELECT *,
  (SELECT count(*) FROM polls p
   WHERE p.hazard = g.hazard AND p.poller = g.poller
     AND p.polled_at > g.gap_start AND p.polled_at < g.gap_end) AS failed_polls
FROM gaps g
WHERE blind_seconds > 0
