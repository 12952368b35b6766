-- uses: checked_features
WITH sightings AS (
  SELECT *, coalesce(magnitude > 3.5, false) AS alerts,
    first(alerts) OVER (PARTITION BY id ORDER BY feed_no) AS first_alerts
  FROM checked_features
  WHERE reason IS NULL)
SELECT id, if(first_alerts, 'false_alert', 'missed') AS verdict,
  first(magnitude ORDER BY feed_no) AS first_magnitude,
  last(magnitude ORDER BY feed_no) AS last_magnitude,
  min(polled_at) AS first_seen_at,
  min(polled_at) FILTER (alerts <> first_alerts) AS changed_at
FROM sightings
GROUP BY id, first_alerts
HAVING last(alerts ORDER BY feed_no) <> first_alerts
