-- The straight pieces of the fault traces, as a start (x, y) and a step (dx, dy).
WITH traces AS (
  SELECT fault_id, [v FOR v IN trace IF isfinite(v.lat) AND isfinite(v.lon)] AS vertices
  FROM fault_lines),
pieces AS (
  SELECT fault_id, vertices[n] AS a, coalesce(vertices[n + 1], a) AS b
  FROM (SELECT *, unnest(range(1, greatest(len(vertices), 2))) AS n
        FROM traces WHERE len(vertices) > 0))
SELECT fault_id, a.lon AS x, a.lat AS y, b.lon - a.lon AS dx, b.lat - a.lat AS dy FROM pieces
