-- uses: valid_songs
SELECT song_id, title, artist_id, year, duration, file_path
FROM valid_songs
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1
