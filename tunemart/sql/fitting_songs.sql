-- uses: staged_songs
SELECT *
FROM staged_songs
WHERE length(song_id) <= 18 AND length(artist_id) <= 18
  AND coalesce(year, 0) BETWEEN -32768 AND 32767
  AND coalesce(abs(duration), 0) < 9999.999995
  AND coalesce(abs(artist_latitude), 0) < 99.999995
  AND coalesce(abs(artist_longitude), 0) < 999.999995
