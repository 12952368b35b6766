WITH newest AS (
  SELECT *, count(*) OVER (PARTITION BY msg_key) - 1 AS superseded_count
  FROM topic_messages
  WHERE topic = 'earthquakes' AND msg_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, msg_partition DESC) = 1)
SELECT decode(msg_key) AS msg_key, decode(msg_value) AS msg_value, msg_partition, msg_offset,
  superseded_count
FROM newest
WHERE msg_value IS NOT NULL
