-- uses: checked_features
WITH stored AS (
  SELECT id, {magnitude: if(isnan(magnitude), NULL, magnitude),
              depth: if(isnan(depth), NULL, depth),
              status: status, event_time: event_time} AS old
  FROM quake_archive
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY event_time DESC, old['magnitude'] DESC, old['depth'] DESC, status DESC) = 1),
revised AS (
  SELECT id, {magnitude: magnitude, depth: depth, status: status,
              event_time: epoch_ms(nullif(time_ms::BIGINT, 0))::TIMESTAMPTZ} AS new
  FROM checked_features
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_no DESC) = 1)
SELECT id, unnest(coalesce(new, old)),
  CASE WHEN old IS NULL THEN 'inserted'
       WHEN new IS NOT NULL AND new IS DISTINCT FROM old THEN 'updated'
       ELSE 'kept' END AS outcome
FROM stored FULL JOIN revised USING (id)
