-- The non-empty lines of the archives' data files, split into unquoted fields.
WITH lines AS (
  SELECT file_path, if(file_path LIKE 'earthquake%', 16, 14) AS width,
    unnest(split(file_text, chr(10))) AS line
  FROM archive_files
  WHERE regexp_full_match(file_path, '(earthquake|wildfire)_stream/part-[^/]*\.csv'))
SELECT file_path, width,
  [nullif(if(part LIKE '"%"', regexp_replace(part[2:-2], '\\(.)', '\1', 'g'), part), '')
   FOR part IN regexp_extract_all(',' || line, ',((?:[^",]|"(?:[^"\\]|\\.?)*"?)*)', 1)] AS cell
FROM lines
WHERE line <> ''
