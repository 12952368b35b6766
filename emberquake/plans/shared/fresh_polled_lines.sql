-- uses: polled_lines
SELECT * REPLACE (acq_time::INT::TEXT AS acq_time),
  concat_ws(',',
    coalesce(regexp_replace(latitude::DECIMAL(18, 9)::TEXT, '(\.\d+?)0*$', '\1'), 'nan'),
    coalesce(regexp_replace(longitude::DECIMAL(18, 9)::TEXT, '(\.\d+?)0*$', '\1'), 'nan'))
      AS location,
  concat_ws('_', acq_date, acq_time::INT, replace(location, ',', '_')) AS msg_key
FROM polled_lines
WHERE fits AND acquired_at >= polled_at - INTERVAL 2 HOUR
