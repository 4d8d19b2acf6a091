-- uses: plays
SELECT file_path, line_no, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time FROM plays
