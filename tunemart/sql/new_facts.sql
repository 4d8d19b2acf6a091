-- uses: valid_plays, valid_songs
SELECT p.file_path, p.line_no, s.file_path AS song_path, p.start_time, p.user_id, p.level,
       s.song_id, s.artist_id, p.session_id, p.location, p.user_agent
FROM valid_plays p
JOIN valid_songs s ON p.song = s.title AND p.artist = s.artist_name
