WITH weekly AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, artist_id, count(DISTINCT user_id) AS listeners
    FROM stored_songplays
    GROUP BY ALL
), compared AS (
    SELECT w.week_start, w.artist_id, w.listeners, coalesce(sum(b.listeners), 0) / 4 AS baseline
    FROM weekly w
    LEFT JOIN weekly b ON b.artist_id = w.artist_id AND w.week_start - b.week_start BETWEEN 7 AND 28
    GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY listeners - baseline DESC, artist_id) AS place,
       artist_id, listeners, baseline, listeners - baseline AS gain
FROM compared
WHERE listeners > baseline
QUALIFY place <= 10
