-- uses: plays
SELECT file_path, line_no, nullif(song, '') AS song, nullif(artist, '') AS artist, user_id,
       nullif(level, '') AS level, nullif(session_id, 0) AS session_id, nullif(location, '') AS location,
       nullif(user_agent, '') AS user_agent, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time
FROM plays
