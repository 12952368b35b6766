-- uses: quake_messages
SELECT id, place, magnitude, event_time, msg_partition, msg_offset
FROM quake_messages ANTI JOIN quake_archive USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, msg_partition, msg_offset) = 1
