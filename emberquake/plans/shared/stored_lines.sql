-- The stored fire lines with their acquisition time, freshness and key.
SELECT *,
  CASE WHEN regexp_full_match(acq_date || ' ' || acq_time, '\d{4}-\d\d-\d\d \d{1,4}')
       THEN try_strptime(
         acq_date || printf(' %02d:%02d', acq_time::INT // 100, acq_time::INT % 100),
         '%Y-%m-%d %H:%M')::TIMESTAMPTZ END AS acquired_at,
  coalesce(acquired_at >= polled_at - INTERVAL 2 HOUR, false) AS fresh,
  concat_ws('_', acq_date, acq_time,
    coalesce(regexp_replace(latitude::DECIMAL(18, 9)::TEXT, '(\.\d+?)0*$', '\1'), 'nan'),
    coalesce(regexp_replace(longitude::DECIMAL(18, 9)::TEXT, '(\.\d+?)0*$', '\1'), 'nan'))
      AS msg_key
FROM (
  SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude)
  FROM fire_detections)
