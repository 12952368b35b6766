-- uses: catalogue, fault_distances
WITH nearest AS (
  SELECT * FROM fault_distances QUALIFY distance <= min(distance) OVER (PARTITION BY id) + 1e-9)
SELECT id, min(fault_id) AS fault_id, min(distance) AS distance_deg
FROM catalogue LEFT JOIN nearest USING (id)
WHERE on_globe
GROUP BY id
