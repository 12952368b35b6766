-- uses: recent_quakes
SELECT bin_no, format('({}, {}]', low, high) AS magnitude_range, count(magnitude) AS quake_count
FROM (VALUES (1, -1, 1), (2, 1, 2), (3, 2, 3), (4, 3, 4), (5, 4, 5)) AS ranges(bin_no, low, high)
LEFT JOIN recent_quakes ON magnitude > low AND magnitude <= high
GROUP BY bin_no, low, high
