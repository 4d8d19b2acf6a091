-- uses: plays
SELECT wall AS start_time, hour(wall) AS hour, day(wall) AS day, week(wall) AS week, month(wall) AS month,
       year(wall) AS year, isodow(wall) <= 5 AS weekday, count(*) AS plays, count(DISTINCT instant) AS instants
FROM (SELECT start_time AS instant, timezone('America/New_York', timezone('UTC', start_time)) AS wall FROM plays)
GROUP BY wall
