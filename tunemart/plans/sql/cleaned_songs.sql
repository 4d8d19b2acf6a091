SELECT file_path, nullif(artist_id, '') AS artist_id, nullif(artist_name, '') AS artist_name,
       nullif(artist_location, '') AS artist_location, nullif(artist_latitude, 0) AS artist_latitude,
       nullif(artist_longitude, 0) AS artist_longitude, nullif(song_id, '') AS song_id,
       nullif(title, '') AS title, nullif(year, 0) AS year, nullif(duration, 0) AS duration
FROM song_records
