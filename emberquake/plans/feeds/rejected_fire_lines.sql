-- uses: polled_lines
SELECT poll_id, seq,
  CASE WHEN NOT fits THEN 'field_count'
       WHEN try_cast(acq_date AS DATE) IS NULL
         OR NOT regexp_full_match(acq_date, '\d{4}-\d\d-\d\d') THEN 'bad_date'
       WHEN acquired_at IS NULL THEN 'bad_time' END AS reason,
  raw_line
FROM polled_lines
WHERE reason IS NOT NULL
