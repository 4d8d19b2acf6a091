-- uses: staged_plays
SELECT * FROM staged_plays
