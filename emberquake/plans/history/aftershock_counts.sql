-- uses: measured_quakes, shock_pairs
SELECT id, magnitude, count(follower_id) AS aftershock_count,
  count(*) FILTER (delay_us <= 24 * 3600e6) AS first_day_count,
  max(follower_magnitude) AS max_aftershock
FROM measured_quakes LEFT JOIN shock_pairs ON shock_id = id
WHERE magnitude >= 5
GROUP BY id, magnitude
