-- uses: loaded_quakes
SELECT * FROM loaded_quakes
