-- uses: recent_fires AS spots, geocoded
SELECT country, count(*) AS fire_count FROM geocoded GROUP BY country
