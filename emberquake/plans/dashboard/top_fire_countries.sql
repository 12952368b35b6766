-- uses: recent_fires AS spots, geocoded
SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INT AS rank_no, country,
  count(*) AS fire_count
FROM geocoded
GROUP BY country
QUALIFY rank_no <= 10
