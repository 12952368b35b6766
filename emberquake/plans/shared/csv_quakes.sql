-- uses: archive_lines
SELECT file_path,
  cell[1] AS id,
  cell[2] AS place,
  nullif(try_cast(cell[3] AS DOUBLE), 'NaN') AS magnitude,
  cell[4] AS mag_type,
  try_cast(cell[5] AS BIGINT) AS time_ms,
  cell[6] AS time_str,
  nullif(try_cast(cell[7] AS DOUBLE), 'NaN') AS longitude,
  nullif(try_cast(cell[8] AS DOUBLE), 'NaN') AS latitude,
  nullif(try_cast(cell[9] AS DOUBLE), 'NaN') AS depth,
  cell[10] AS tsunami,
  nullif(try_cast(cell[11] AS DOUBLE), 'NaN') AS sig,
  cell[12] AS event_type,
  cell[13] AS status,
  nullif(try_cast(cell[14] AS DOUBLE), 'NaN') AS gap,
  nullif(try_cast(cell[15] AS DOUBLE), 'NaN') AS rms,
  CASE WHEN regexp_full_match(time_str, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
       THEN try_cast(regexp_replace(time_str, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
  END AS event_time
FROM archive_lines
WHERE width = 16 AND len(cell) = 16
