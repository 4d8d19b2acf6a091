-- uses: valid_plays
SELECT user_id, first_name, last_name, gender, level, file_path AS source_file,
       start_time < max(start_time) OVER (PARTITION BY user_id) AS stale
FROM valid_plays
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, start_time DESC, line_no DESC) = 1
UNION ALL
SELECT *, NULL, false FROM stored_users ANTI JOIN valid_plays USING (user_id)
