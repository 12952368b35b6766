-- uses: recent_quakes
SELECT row_number() OVER (ORDER BY count(*) DESC, region)::INT AS rank_no, region,
  count(*) AS quake_count
FROM recent_quakes
GROUP BY region
QUALIFY rank_no <= 10
