-- uses: csv_quakes, csv_fires
SELECT hazard, event_time::DATE AS event_date, count(*) AS row_count,
  count(latitude + longitude) AS located_count, count(DISTINCT file_path) AS file_count
FROM (SELECT 'quake' AS hazard, * FROM csv_quakes
      UNION ALL BY NAME
      SELECT 'fire' AS hazard, * FROM csv_fires)
GROUP BY ALL
