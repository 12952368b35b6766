-- uses: archived_quakes
WITH counts AS (
  SELECT event_time::DATE AS event_date, region, count(*) AS quake_count
  FROM archived_quakes
  WHERE event_time IS NOT NULL AND NOT (isnan(magnitude) OR isnan(latitude) OR isnan(longitude))
  GROUP BY ALL)
SELECT event_date,
  row_number() OVER (PARTITION BY event_date ORDER BY quake_count DESC, region)::INT AS rank_no,
  region, quake_count
FROM counts
QUALIFY rank_no <= 10
