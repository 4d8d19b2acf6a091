-- uses: plays
SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       min(start_time) AS first_played, max(start_time) AS last_played,
       EXISTS (FROM song_records WHERE artist_name = artist) AS artist_known
FROM plays
ANTI JOIN song_records ON title = song AND artist_name = artist
WHERE song <> '' AND artist <> ''
GROUP BY song, artist
