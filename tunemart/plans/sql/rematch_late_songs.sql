-- uses: new_facts, fitting_songs
SELECT p.file_path, p.line_no, s.file_path AS song_path, p.start_time, p.user_id, s.song_id, s.artist_id
FROM valid_plays p
ANTI JOIN new_facts USING (file_path, line_no)
JOIN fitting_songs s ON p.song = s.title AND p.artist = s.artist_name
