-- uses: delimited_songs
SELECT * FROM delimited_songs
