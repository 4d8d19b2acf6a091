-- uses: screened_lines, screened_songs
SELECT 'log_lines' AS source_table, file_path, line_no, reason, line AS raw_text
FROM screened_lines
WHERE reason IS NOT NULL
UNION ALL
SELECT 'song_files', file_path, 1, reason, body FROM screened_songs WHERE reason IS NOT NULL
