-- The fire archive with each row's acquisition time.
SELECT *,
  CASE WHEN regexp_full_match(acq_date || ' ' || acq_time, '\d{4}-\d\d-\d\d \d{1,4}')
       THEN try_strptime(
         acq_date || printf(' %02d:%02d', acq_time::INT // 100, acq_time::INT % 100),
         '%Y-%m-%d %H:%M')::TIMESTAMPTZ END AS acquired_at
FROM fire_archive
