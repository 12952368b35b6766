SELECT coalesce(event_time::DATE::TEXT, 'all') AS day_label, count(*) AS row_count,
  count(DISTINCT (acq_date, acq_time, latitude, longitude)) AS detections,
  count(DISTINCT (latitude, longitude)) AS spots
FROM fire_archive
WHERE isfinite(latitude + longitude)
  AND event_time IS NOT NULL AND acq_date IS NOT NULL AND acq_time IS NOT NULL
GROUP BY ROLLUP (event_time::DATE)
