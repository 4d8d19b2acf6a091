-- One row per catalogue record and checked column. problem is null where the value fits.
SELECT file_path,
       unnest(['song_id', 'artist_id', 'year', 'duration', 'artist_latitude', 'artist_longitude']) AS column_name,
       unnest([
           CASE WHEN coalesce(song_id, '') = '' THEN 'missing' WHEN length(song_id) > 18 THEN 'too_long' END,
           CASE WHEN coalesce(artist_id, '') = '' THEN 'missing' WHEN length(artist_id) > 18 THEN 'too_long' END,
           CASE WHEN year NOT BETWEEN -32768 AND 32767 THEN 'out_of_range' END,
           CASE WHEN abs(duration) >= 9999.999995 THEN 'out_of_range' END,
           CASE WHEN abs(artist_latitude) >= 99.999995 THEN 'out_of_range' END,
           CASE WHEN abs(artist_longitude) >= 999.999995 THEN 'out_of_range' END
       ]) AS problem
FROM song_records
