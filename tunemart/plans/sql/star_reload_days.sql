-- uses: valid_plays, new_facts
WITH reloaded AS (SELECT DISTINCT CAST(start_time AS DATE) AS play_date FROM valid_plays),
     before AS (SELECT CAST(start_time AS DATE) AS play_date, user_id, song_id FROM stored_songplays),
     after AS (
         SELECT * FROM before ANTI JOIN reloaded USING (play_date)
         UNION ALL SELECT CAST(start_time AS DATE), user_id, song_id FROM new_facts
     )
SELECT d.play_date, d.play_date IN (FROM reloaded) AS reloaded,
       (SELECT count(*) FROM before WHERE play_date = d.play_date) AS facts_before,
       count(user_id) AS facts_after, count(DISTINCT user_id) AS listeners_after, count(DISTINCT song_id) AS songs_after
FROM (FROM reloaded UNION SELECT play_date FROM before) d
LEFT JOIN after USING (play_date)
GROUP BY d.play_date
