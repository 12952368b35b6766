SELECT id, count(*) AS copies, count(DISTINCT magnitude) AS magnitude_count,
  min(magnitude) AS min_magnitude, max(magnitude) AS max_magnitude,
  count(*) FILTER (magnitude > 3.5) AS alert_count, min(event_time) AS first_event
FROM (SELECT id, event_time, if(isnan(magnitude), NULL, magnitude) AS magnitude FROM quake_archive)
WHERE id IS NOT NULL
GROUP BY id
HAVING copies > 1
