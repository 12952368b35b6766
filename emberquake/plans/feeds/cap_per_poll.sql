-- uses: published_stored_lines
SELECT product, area, polled_at, poll_id, seq, acquired_at, latitude, longitude
FROM published_stored_lines
