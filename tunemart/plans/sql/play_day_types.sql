-- uses: plays
SELECT file_path, line_no, start_time, isodow(start_time) <= 5 AS weekday FROM plays
