-- uses: new_time
SELECT * FROM new_time
