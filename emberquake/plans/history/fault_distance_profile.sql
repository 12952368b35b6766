-- uses: measured_quakes, fault_distances
WITH quakes AS (
  SELECT id, magnitude, coalesce(min(distance), 5) AS distance
  FROM measured_quakes LEFT JOIN fault_distances USING (id)
  GROUP BY id, magnitude),
bands AS (
  SELECT row_number() OVER (ORDER BY from_deg)::INT AS band_no, from_deg,
    lead(from_deg, 1, 'inf') OVER (ORDER BY from_deg) AS to_deg
  FROM (SELECT unnest([0, 0.1, 0.25, 0.5, 1, 2, 5])::DOUBLE AS from_deg))
SELECT band_no, from_deg, count(id) AS quake_count,
  count(*) FILTER (magnitude > 3.5) AS strong_count, avg(magnitude) AS mean_magnitude,
  sum(count(id)) OVER (ORDER BY band_no) / nullif(sum(count(id)) OVER (), 0) AS cumulative_share
FROM bands LEFT JOIN quakes ON distance >= from_deg AND distance < to_deg
GROUP BY band_no, from_deg
