SELECT place, count(*) AS quake_count FROM quake_archive WHERE place IS NOT NULL GROUP BY place
