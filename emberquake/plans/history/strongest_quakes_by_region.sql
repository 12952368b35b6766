-- uses: catalogue
SELECT region, year(event_time)::INT AS event_year,
  row_number() OVER (PARTITION BY region, event_year ORDER BY magnitude DESC, event_time, id)::INT
    AS rank_no,
  id, magnitude, event_time
FROM catalogue
WHERE isfinite(magnitude)
QUALIFY rank_no <= 3
