-- uses: plays
SELECT file_path, line_no, start_time,
       hour(start_time) AS hour, day(start_time) AS day, month(start_time) AS month, year(start_time) AS year
FROM plays
