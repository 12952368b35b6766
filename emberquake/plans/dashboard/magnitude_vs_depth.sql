-- uses: recent_quakes
SELECT depth, magnitude, region, event_time FROM recent_quakes WHERE NOT isnan(depth)
