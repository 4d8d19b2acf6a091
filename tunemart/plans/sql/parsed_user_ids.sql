SELECT file_path, line_no, user_id AS logged_id,
       CASE WHEN regexp_full_match(user_id, '[0-9]{1,18}') THEN CAST(user_id AS BIGINT) END AS user_id
FROM log_events
WHERE page = 'NextSong' AND user_id <> ''
