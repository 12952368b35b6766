-- The archive's identified, located quakes above the alert threshold.
SELECT * FROM quake_archive
WHERE id IS NOT NULL AND isfinite(magnitude) AND magnitude > 3.5
  AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
