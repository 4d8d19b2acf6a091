-- uses: song_problems
SELECT file_path, song_id, nullif(title, '') AS title, artist_id,
       CAST(nullif(year, 0) AS SMALLINT) AS year,
       CAST(round(nullif(duration, 0), 5) AS DECIMAL(9, 5)) AS duration,
       nullif(artist_name, '') AS artist_name, nullif(artist_location, '') AS artist_location,
       CAST(round(nullif(artist_latitude, 0), 5) AS DECIMAL(7, 5)) AS latitude,
       CAST(round(nullif(artist_longitude, 0), 5) AS DECIMAL(8, 5)) AS longitude
FROM song_records
WHERE file_path NOT IN (SELECT file_path FROM song_problems WHERE problem IS NOT NULL)
