-- uses: catalogue
SELECT latitude, longitude FROM catalogue WHERE on_globe
