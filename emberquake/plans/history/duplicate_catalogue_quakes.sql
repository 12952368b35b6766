-- uses: catalogue
WITH RECURSIVE quakes AS (
  SELECT id, event_time, radians(latitude) AS lat, radians(longitude) AS lon,
    if(isfinite(magnitude), magnitude, NULL) AS magnitude
  FROM catalogue WHERE on_globe),
matches AS (
  SELECT a.id, b.id AS other
  FROM quakes a JOIN quakes b
    ON b.event_time BETWEEN a.event_time - INTERVAL 2 SECOND AND a.event_time + INTERVAL 2 SECOND
  WHERE a.id <> b.id AND coalesce(round(abs(a.magnitude - b.magnitude), 6) <= 0.3, true)
    AND 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2
      + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) <= 10),
reached AS (
  SELECT id, other FROM matches
  UNION
  SELECT r.id, m.other FROM reached r JOIN matches m ON m.id = r.other)
SELECT own.id, own.event_time,
  first(q.id ORDER BY q.magnitude IS NULL, q.event_time, q.id) AS kept_id, count(*) AS group_size
FROM reached r JOIN quakes own ON own.id = r.id JOIN quakes q ON q.id = r.other
GROUP BY own.id, own.event_time
