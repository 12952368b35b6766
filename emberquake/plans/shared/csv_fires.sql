-- uses: archive_lines
SELECT file_path,
  nullif(try_cast(cell[1] AS DOUBLE), 'NaN') AS latitude,
  nullif(try_cast(cell[2] AS DOUBLE), 'NaN') AS longitude,
  nullif(try_cast(cell[3] AS DOUBLE), 'NaN') AS brightness,
  nullif(try_cast(cell[4] AS DOUBLE), 'NaN') AS scan,
  nullif(try_cast(cell[5] AS DOUBLE), 'NaN') AS track,
  cell[6] AS acq_date,
  cell[7] AS acq_time,
  cell[8] AS satellite,
  cell[9] AS confidence,
  cell[10] AS version,
  cell[11] AS fire_type,
  cell[12] AS daynight,
  cell[13] AS location,
  CASE WHEN regexp_full_match(acq_date, '\d{4}-\d\d-\d\d')
       THEN try_cast(acq_date AS DATE)::TIMESTAMPTZ END AS event_time
FROM archive_lines
WHERE width = 14 AND len(cell) = 14
