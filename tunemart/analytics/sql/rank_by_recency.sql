-- uses: plays
SELECT file_path, line_no, user_id, start_time,
       rank() OVER (PARTITION BY user_id ORDER BY start_time DESC) AS recency_rank
FROM plays
