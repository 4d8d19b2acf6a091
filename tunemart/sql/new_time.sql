-- uses: valid_plays
SELECT DISTINCT start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, isodow(start_time) <= 5 AS weekday
FROM valid_plays
