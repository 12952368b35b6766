-- uses: recent_quakes
SELECT id, depth, magnitude, event_time
FROM recent_quakes
WHERE isfinite(magnitude) AND isfinite(depth)
