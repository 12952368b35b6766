-- uses: checked_features
WITH changes AS (
  SELECT *, (magnitude, depth, status) IS DISTINCT FROM
    lag((magnitude, depth, status)) OVER (PARTITION BY id ORDER BY feed_no) AS changed
  FROM checked_features
  WHERE reason IS NULL),
numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY feed_no)::INT AS version_no
  FROM changes)
SELECT id, version_no, magnitude, depth, status, min(polled_at) AS valid_from,
  lead(min(polled_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
  count(*) AS sightings
FROM numbered
GROUP BY id, version_no, magnitude, depth, status
