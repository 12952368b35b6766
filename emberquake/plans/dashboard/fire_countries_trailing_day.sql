-- uses: acquired_fires AS spots, geocoded
SELECT country, count(*) AS fire_count,
  count(*) FILTER (acquired_at::DATE < DATE '2024-01-30') AS yesterday_count,
  max(acquired_at) AS last_acquired_at
FROM geocoded
WHERE NOT (isnan(latitude) OR isnan(longitude))
  AND acquired_at > TIMESTAMPTZ '2024-01-29 18:00:00+00'
GROUP BY country
