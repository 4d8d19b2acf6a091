-- uses: delimited_songs
SELECT *, false AS inserted FROM stored_songs
UNION ALL
SELECT song_id, title, artist_id, CAST(nullif(year, 0) AS SMALLINT),
       CAST(round(nullif(duration, 0), 5) AS DECIMAL(9, 5)), true
FROM delimited_songs
ANTI JOIN stored_songs USING (song_id)
WHERE length(song_id) <= 18 AND length(artist_id) <= 18
  AND coalesce(year, 0) BETWEEN -32768 AND 32767
  AND coalesce(abs(duration), 0) < 9999.999995
  AND coalesce(abs(artist_latitude), 0) < 99.999995
  AND coalesce(abs(artist_longitude), 0) < 999.999995
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1
