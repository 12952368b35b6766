-- uses: published_fires AS spots, geocoded
SELECT country, count(*) AS fire_count, count(*) FILTER (confidence = 'nominal') AS alert_count
FROM geocoded
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND acq_date >= '2024-01-30'
GROUP BY country
