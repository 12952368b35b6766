-- uses: recent_quakes
SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS quake_count
FROM recent_quakes
GROUP BY minute_start
