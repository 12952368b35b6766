-- uses: measured_quakes AS spots, geocoded
SELECT country, count(*) AS quake_count, count(*) FILTER (magnitude > 3.5) AS strong_count,
  avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude,
  count(DISTINCT year(event_time)) FILTER (magnitude > 3.5) AS strong_years,
  row_number() OVER (ORDER BY strong_count DESC, country)::INT AS risk_rank
FROM geocoded
GROUP BY country
