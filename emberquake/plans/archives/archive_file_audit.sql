-- uses: archive_lines
WITH counts AS (
  SELECT file_path, count(*) FILTER (len(cell) = width) AS good_lines,
    count(*) FILTER (len(cell) <> width) AS rejected_lines
  FROM archive_files LEFT JOIN archive_lines USING (file_path)
  GROUP BY file_path)
SELECT file_path,
  CASE WHEN NOT regexp_full_match(file_path, '(earthquake|wildfire)_stream/part-[^/]*\.csv')
         THEN 'ignored'
       WHEN good_lines + rejected_lines = 0 THEN 'empty'
       WHEN rejected_lines = 0 THEN 'clean'
       WHEN good_lines = 0 THEN 'unreadable'
       ELSE 'damaged' END AS verdict,
  good_lines, rejected_lines
FROM counts
