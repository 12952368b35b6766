-- uses: catalogue, fault_segments
-- By brute force, as a check: every located quake against every segment.
WITH projected AS (
  SELECT id, fault_id, longitude - x AS px, latitude - y AS py, dx, dy,
    if(dx = 0 AND dy = 0, 0, least(1, greatest(0, (px * dx + py * dy) / (dx * dx + dy * dy)))) AS t
  FROM catalogue JOIN fault_segments ON on_globe)
SELECT id, fault_id, sqrt(min((px - t * dx) * (px - t * dx) + (py - t * dy) * (py - t * dy)))
  AS distance
FROM projected
GROUP BY id, fault_id
