-- uses: plays
SELECT file_path, line_no, user_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(gender, '') AS gender, nullif(level, '') AS level, start_time,
       count(*) OVER (PARTITION BY user_id, start_time) AS tied_rows
FROM plays
QUALIFY start_time = max(start_time) OVER (PARTITION BY user_id)
