-- uses: new_songs
SELECT *, false AS inserted FROM stored_songs
UNION ALL
SELECT * EXCLUDE (file_path), true FROM new_songs ANTI JOIN stored_songs USING (song_id)
