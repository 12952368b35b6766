-- The rows of "spots" with their nearest place. By brute force, as a check.
WITH measured AS (
  SELECT *,
    (SELECT min((latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon))
     FROM places) AS squared_distance
  FROM spots),
matched AS (
  SELECT *,
    (SELECT min(place_id) FROM places
     WHERE (latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon)
       <= squared_distance) AS place_id
  FROM measured)
SELECT matched.*, coalesce(cc, 'Unknown') AS country FROM matched LEFT JOIN places USING (place_id)
