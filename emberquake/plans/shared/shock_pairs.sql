-- uses: measured_quakes
-- Each strong quake with the weaker ones that follow within 50 km and a week.
SELECT a.id AS shock_id, a.magnitude AS shock_magnitude, b.id AS follower_id,
  b.magnitude AS follower_magnitude, epoch_us(b.event_time) - epoch_us(a.event_time) AS delay_us
FROM measured_quakes a
JOIN measured_quakes b
  ON b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 168 HOUR
WHERE a.magnitude > 3.5 AND b.magnitude < a.magnitude
  AND 2 * 6371 * asin(least(1, sqrt(
      pow(sin(radians(a.latitude - b.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 50
