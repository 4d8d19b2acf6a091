-- uses: valid_plays
SELECT p.file_path, p.line_no, s.file_path AS song_path, p.start_time, p.user_id, p.level,
       nullif(s.song_id, '') AS song_id, s.artist_id, p.session_id, p.location, p.user_agent
FROM valid_plays p
JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
WHERE s.artist_id <> ''
