-- uses: log_objects
SELECT file_path, line_no,
       nullif(doc ->> 'userId', '') AS user_id, nullif(doc ->> 'sessionId', '') AS session_id,
       nullif(doc ->> 'page', '') AS page, nullif(doc ->> 'level', '') AS level,
       nullif(doc ->> 'ts', '') AS ts, nullif(doc ->> 'status', '') AS status,
       nullif(doc ->> 'song', '') AS song, nullif(doc ->> 'artist', '') AS artist,
       nullif(doc ->> 'userAgent', '') AS user_agent
FROM log_objects
WHERE doc IS NOT NULL
