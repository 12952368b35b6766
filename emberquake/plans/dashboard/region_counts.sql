-- uses: recent_quakes
SELECT region, count(*) AS quake_count FROM recent_quakes GROUP BY region
