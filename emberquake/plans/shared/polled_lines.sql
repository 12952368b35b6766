-- The lines of every readable fire snapshot, each read by its snapshot's header.
WITH bodies AS (
  SELECT *, regexp_split_to_array(body, '\r?\n') AS texts, split(texts[1], ',') AS header,
    [text FOR text IN texts[2:] IF text <> ''] AS lines
  FROM fire_polls
  WHERE http_status = 200 AND list_has_all(header, ['acq_date', 'acq_time'])),
lines AS (
  SELECT product, area, polled_at, poll_id, header,
    generate_subscripts(lines, 1) - 1 AS seq, unnest(lines) AS raw_line
  FROM bodies),
named AS (
  SELECT *, split(raw_line, ',') AS parts, len(parts) = len(header) AS fits,
    map(header, [nullif(part, '') FOR part IN list_resize(parts, len(header))]) AS cell
  FROM lines),
typed AS (
  SELECT product, area, polled_at, poll_id, seq, raw_line, fits,
    nullif(try_cast(cell['latitude'] AS DOUBLE), 'NaN') AS latitude,
    nullif(try_cast(cell['longitude'] AS DOUBLE), 'NaN') AS longitude,
    try_cast(cell[if('bright_ti4' IN header, 'bright_ti4', 'brightness')] AS DOUBLE) AS brightness,
    try_cast(cell['scan'] AS DOUBLE) AS scan, try_cast(cell['track'] AS DOUBLE) AS track,
    cell['acq_date'] AS acq_date, cell['acq_time'] AS acq_time, cell['satellite'] AS satellite,
    cell['confidence'] AS confidence, cell['version'] AS version, cell['type'] AS fire_type,
    cell['daynight'] AS daynight
  FROM named)
SELECT *,
  CASE WHEN regexp_full_match(acq_date || ' ' || acq_time, '\d{4}-\d\d-\d\d \d{1,4}')
       THEN try_strptime(
         acq_date || printf(' %02d:%02d', acq_time::INT // 100, acq_time::INT % 100),
         '%Y-%m-%d %H:%M')::TIMESTAMPTZ END AS acquired_at
FROM typed
