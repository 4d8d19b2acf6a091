-- uses: plays
SELECT file_path, line_no, start_time, week(start_time) AS week, year(start_time) AS year FROM plays
