-- uses: screened_songs
SELECT file_path, fields['artist_id'] AS artist_id, fields['artist_name'] AS artist_name,
       fields['artist_location'] AS artist_location,
       TRY_CAST(fields['artist_latitude'] AS DECIMAL(38, 18)) AS artist_latitude,
       TRY_CAST(fields['artist_longitude'] AS DECIMAL(38, 18)) AS artist_longitude,
       fields['song_id'] AS song_id, fields['title'] AS title, TRY_CAST(fields['year'] AS INT) AS year,
       TRY_CAST(fields['duration'] AS DECIMAL(38, 18)) AS duration
FROM screened_songs
WHERE reason IS NULL
