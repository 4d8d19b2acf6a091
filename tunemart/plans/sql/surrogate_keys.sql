-- uses: new_facts
SELECT row_number() OVER (ORDER BY start_time, file_path, line_no, song_path) AS songplay_id,
       start_time, file_path, line_no, song_path
FROM new_facts
