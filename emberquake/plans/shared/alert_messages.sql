-- uses: quake_messages, fire_messages
SELECT topic, msg_partition, msg_offset, sent_at, id, place, magnitude, brightness, confidence,
  latitude, longitude, event_time
FROM (
  SELECT * FROM quake_messages WHERE magnitude > 3.5 AND NOT isnan(magnitude)
  UNION ALL BY NAME
  SELECT * FROM fire_messages WHERE confidence = 'nominal')
