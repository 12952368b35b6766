-- uses: catalogue
SELECT region, metric, list(value ORDER BY value) AS sorted_values
FROM (SELECT region, unnest(['magnitude', 'depth']) AS metric, unnest([magnitude, depth]) AS value
      FROM catalogue)
WHERE isfinite(value)
GROUP BY region, metric
