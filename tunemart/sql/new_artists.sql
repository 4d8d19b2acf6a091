-- uses: valid_songs
SELECT artist_id, artist_name AS name, artist_location AS location, latitude, longitude
FROM valid_songs
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path) = 1
