-- uses: log_texts
SELECT * FROM log_texts
