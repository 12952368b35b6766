-- uses: alert_messages AS spots, geocoded
WITH RECURSIVE alerts AS (
  SELECT topic, msg_partition, msg_offset, sent_at, magnitude, country,
    if(isfinite(latitude) AND isfinite(longitude), place_id, NULL) AS place_no,
    row_number() OVER (
      PARTITION BY topic, place_no ORDER BY sent_at, msg_partition, msg_offset) AS turn
  FROM geocoded),
chained AS (
  SELECT *,
    (SELECT min(b.turn) FROM alerts b
     WHERE b.topic = a.topic AND b.place_no = a.place_no AND b.turn > a.turn
       AND (b.sent_at >= a.sent_at + INTERVAL 1 HOUR OR b.magnitude > a.magnitude)) AS next_turn
  FROM alerts a),
notified AS (
  SELECT *, 0::BIGINT AS suppressed_count FROM chained WHERE turn = 1 OR place_no IS NULL
  UNION ALL
  SELECT c.*, c.turn - n.turn - 1
  FROM notified n
  JOIN chained c ON c.topic = n.topic AND c.place_no = n.place_no AND c.turn = n.next_turn)
SELECT topic, msg_partition, msg_offset, sent_at, place_no AS place_id,
  if(place_no IS NULL, 'Unknown', country) AS country, magnitude, suppressed_count
FROM notified
