-- uses: quake_messages
WITH winners AS (
  SELECT * FROM quake_messages
  WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR doc IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, msg_partition DESC) = 1)
SELECT decode(msg_key) AS msg_key, msg_offset, place, magnitude, depth, status, event_time
FROM winners
WHERE msg_value IS NOT NULL
