-- uses: measured_quakes, fault_distances, fault_segments
WITH near AS (SELECT * FROM fault_distances JOIN measured_quakes USING (id) WHERE distance <= 0.5)
SELECT f.fault_id,
  (SELECT coalesce(sum(sqrt(dx * dx + dy * dy)), 0) FROM fault_segments s
   WHERE s.fault_id = f.fault_id) AS length_deg,
  count(id) AS quake_count, count(*) FILTER (magnitude > 3.5) AS strong_count,
  max(magnitude) AS max_magnitude, max(event_time) AS last_quake_at
FROM fault_lines f LEFT JOIN near USING (fault_id)
GROUP BY f.fault_id
