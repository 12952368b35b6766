-- uses: checked_features
WITH valid AS (
  SELECT c.*, properties AS p,
    [if(isnan(x), NULL, x) FOR x IN geometry.coordinates[:2] || [p['sig'], p['gap'], p['rms']]] AS n
  FROM checked_features c JOIN quake_features USING (poll_id, seq)
  WHERE reason IS NULL)
SELECT polled_at, poll_id, seq, id, p.place, magnitude, p.mag_type, time_ms::BIGINT AS time_ms,
  replace(strftime(epoch_ms(nullif(time_ms::BIGINT, 0)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
          '.000000', '') AS time_str,
  n[1] AS longitude, n[2] AS latitude, depth, coalesce(p.tsunami::TEXT, 'None') AS tsunami,
  n[3] AS sig, p.event_type, status, n[4] AS gap, n[5] AS rms
FROM valid
