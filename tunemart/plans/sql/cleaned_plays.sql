-- uses: new_time
SELECT * FROM valid_plays JOIN new_time USING (start_time)
