-- uses: valid_plays
SELECT user_id, first_name, last_name, gender, level
FROM valid_plays
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, file_path DESC, line_no DESC) = 1
