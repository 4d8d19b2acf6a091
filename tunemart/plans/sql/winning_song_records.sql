-- uses: new_songs
SELECT * FROM new_songs
