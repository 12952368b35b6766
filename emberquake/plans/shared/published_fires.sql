-- uses: fresh_polled_lines
WITH RECURSIVE listed AS (
  SELECT *, dense_rank() OVER (PARTITION BY product, area ORDER BY polled_at, poll_id) AS turn
  FROM fresh_polled_lines
  QUALIFY row_number() OVER (
    PARTITION BY product, area, polled_at, poll_id, msg_key ORDER BY seq) = 1),
polls AS (SELECT product, area, turn, list(msg_key ORDER BY seq) AS keys FROM listed GROUP BY ALL),
turns AS (
  SELECT product, area, turn, keys[:50] AS taken, keys[:0] AS earlier FROM polls WHERE turn = 1
  UNION ALL
  SELECT p.product, p.area, p.turn,
    [key FOR key IN p.keys IF key NOT IN t.earlier AND key NOT IN t.taken][:50],
    t.earlier || t.taken
  FROM turns t JOIN polls p ON p.product = t.product AND p.area = t.area AND p.turn = t.turn + 1)
SELECT listed.*
FROM listed
JOIN (SELECT product, area, turn, unnest(taken) AS msg_key FROM turns)
  USING (product, area, turn, msg_key)
