-- uses: new_artists
SELECT * FROM new_artists
