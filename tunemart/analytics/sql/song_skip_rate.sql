-- uses: plays
SELECT song, artist, count(*) AS plays, count(gap) AS followed, count(*) FILTER (gap < 30000) AS skips,
       skips / nullif(followed, 0) AS skip_rate
FROM (
    SELECT song, artist,
           min(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               - ts AS gap
    FROM plays
    WHERE session_id <> 0
)
WHERE song <> '' AND artist <> ''
GROUP BY song, artist
