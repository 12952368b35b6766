-- The rows of both archives, with quakes only if they have a finite magnitude.
SELECT 'quake' AS hazard, * FROM quake_archive WHERE isfinite(magnitude)
UNION ALL BY NAME
SELECT 'fire' AS hazard, * FROM fire_archive
