-- uses: screened_lines
SELECT file_path, line_no, fields['song'] AS song, fields['artist'] AS artist,
       TRY_CAST(fields['userId'] AS BIGINT) AS user_id,
       fields['firstName'] AS first_name, fields['lastName'] AS last_name, fields['gender'] AS gender,
       fields['level'] AS level, fields['sessionId'] AS session_id, fields['location'] AS location,
       nullif(trim(fields['userAgent'], '"'), '') AS user_agent,
       make_timestamp((ts // 1000 + CAST(ts % 1000 > 500 OR ts % 2000 = 1500 AS INT)) * 1000000) AS start_time,
       hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, isodow(start_time) <= 5 AS weekday
FROM (SELECT *, coalesce(TRY_CAST(fields['ts'] AS BIGINT), 0) AS ts FROM screened_lines)
WHERE is_play AND reason IS NULL
