WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS audience
    FROM (SELECT DISTINCT user_id, artist_id FROM stored_songplays)
    QUALIFY audience >= 10
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_listeners,
       count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM members a
JOIN members b ON a.user_id = b.user_id AND a.artist_id < b.artist_id
GROUP BY a.artist_id, b.artist_id, a.audience, b.audience
HAVING similarity >= 0.15
