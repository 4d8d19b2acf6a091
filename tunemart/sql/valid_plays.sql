-- uses: plays
SELECT file_path, line_no, user_id, start_time,
       nullif(song, '') AS song, nullif(artist, '') AS artist,
       nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(gender, '') AS gender, nullif(level, '') AS level,
       nullif(session_id, 0) AS session_id, nullif(location, '') AS location,
       nullif(trim(user_agent, '"'), '') AS user_agent
FROM plays
WHERE coalesce(length(level), 0) <= 4
