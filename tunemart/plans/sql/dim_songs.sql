-- uses: new_songs
SELECT * EXCLUDE (file_path) FROM new_songs
