-- uses: loaded_fires
SELECT * FROM loaded_fires
