-- uses: plays
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song, artist) AS place,
       song, artist, count(*) AS plays
FROM (
    SELECT song, artist, time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT user_id, ts, song, artist, start_time FROM plays WHERE song <> '' AND artist <> '')
)
GROUP BY window_start, song, artist
QUALIFY place <= 5
