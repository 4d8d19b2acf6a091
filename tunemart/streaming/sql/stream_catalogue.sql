-- uses: new_songs
SELECT * RENAME (file_path AS source_file) FROM new_songs
