-- uses: published_quakes
SELECT id AS msg_key, * FROM published_quakes
