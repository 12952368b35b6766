-- uses: measured_quakes, shock_pairs
WITH RECURSIVE parents AS (
  SELECT id, first(shock_id ORDER BY delay_us, shock_magnitude DESC, shock_id) AS parent_id
  FROM measured_quakes LEFT JOIN shock_pairs ON follower_id = id
  GROUP BY id),
descent AS (
  SELECT id, parent_id, id AS mainshock_id, 0 AS generation FROM parents WHERE parent_id IS NULL
  UNION ALL
  SELECT p.id, p.parent_id, d.mainshock_id, d.generation + 1
  FROM parents p JOIN descent d ON p.parent_id = d.id)
SELECT * FROM descent
