-- uses: staged_songs
SELECT row_number() OVER (ORDER BY file_path) AS id, * FROM staged_songs
