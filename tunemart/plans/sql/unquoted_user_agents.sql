-- uses: plays
SELECT file_path, line_no, trim(user_agent, '"') AS user_agent FROM plays
