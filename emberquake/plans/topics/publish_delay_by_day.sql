-- uses: quake_messages, fire_messages
WITH delays AS (
  SELECT topic, sent_at::DATE AS sent_date,
    (epoch_us(sent_at) - epoch_us(event_time)) / 1e6 AS delay
  FROM (SELECT topic, sent_at, event_time FROM quake_messages
        UNION ALL
        SELECT topic, sent_at, acquired_at FROM fire_messages)
  WHERE event_time IS NOT NULL)
SELECT topic, sent_date, count(*) AS message_count,
  list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
  list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
  max(delay) AS max_seconds, count(*) FILTER (delay > 7200) AS late_count
FROM delays
GROUP BY topic, sent_date
