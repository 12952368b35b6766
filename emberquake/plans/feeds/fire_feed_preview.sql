SELECT poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY seq)::INT AS line_no,
  count(*) OVER (PARTITION BY poll_id) AS fetched_count,
  latitude, longitude, bright_ti4, acq_date, acq_time, confidence
FROM fire_detections
QUALIFY line_no <= 5
