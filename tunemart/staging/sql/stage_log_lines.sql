-- uses: staged_plays
SELECT row_number() OVER (ORDER BY file_path, line_no) AS id, * FROM staged_plays
