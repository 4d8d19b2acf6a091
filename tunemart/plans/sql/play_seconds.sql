-- uses: plays
SELECT file_path, line_no, ts, epoch_us(start_time) // 1000000 AS epoch_second FROM plays
