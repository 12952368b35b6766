-- uses: alert_messages
SELECT * EXCLUDE (sent_at) FROM alert_messages
