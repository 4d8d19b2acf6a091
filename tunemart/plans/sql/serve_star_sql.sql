SELECT CAST(start_time AS DATE) AS play_date, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT f.artist_id) AS artists,
       CAST(coalesce(sum(duration), 0) AS DECIMAL(28, 5)) AS seconds,
       count(*) FILTER (
           s.song_id IS NOT NULL
           AND start_time IN (SELECT start_time FROM stored_time)
           AND user_id IN (SELECT user_id FROM stored_users)
           AND f.artist_id IN (SELECT artist_id FROM stored_artists)
       ) AS resolved_plays
FROM stored_songplays f
LEFT JOIN stored_songs s ON s.song_id = f.song_id
GROUP BY play_date
