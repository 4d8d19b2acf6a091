-- uses: fitting_plays, fitting_songs
-- Which fact gets which id is left open.
WITH songs AS (SELECT DISTINCT ON (song_id) * FROM fitting_songs ORDER BY file_path),
     artists AS (SELECT DISTINCT ON (artist_id) * FROM fitting_songs ORDER BY file_path),
     users AS (SELECT DISTINCT ON (user_id) * FROM fitting_plays ORDER BY start_time DESC, file_path DESC, line_no DESC)
SELECT row_number() OVER () AS songplay_id, p.start_time, p.user_id, p.level, m.song_id, m.artist_id,
       p.session_id, p.location, p.user_agent,
       s.title, s.year AS song_year, CAST(round(s.duration, 5) AS DECIMAL(9, 5)) AS duration,
       a.artist_name, a.artist_location, u.first_name, u.last_name, u.level AS user_level, p.week, p.weekday
FROM fitting_plays p
JOIN fitting_songs m ON p.song = m.title AND p.artist = m.artist_name
JOIN songs s ON s.song_id = m.song_id
JOIN artists a ON a.artist_id = m.artist_id
JOIN users u ON u.user_id = p.user_id
