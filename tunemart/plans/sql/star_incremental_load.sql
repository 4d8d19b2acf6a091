-- uses: new_artists, new_songs, new_users, new_time, new_facts, stored_keys
WITH offered AS (
    SELECT 'artists' AS entity, artist_id AS key FROM new_artists
    UNION ALL SELECT 'songs', song_id FROM new_songs
    UNION ALL SELECT 'users', CAST(user_id AS VARCHAR) FROM new_users
    UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S') FROM new_time
), merged AS (
    SELECT entity, s.key IS NOT NULL AS was_stored, o.key IS NOT NULL AS was_offered
    FROM (SELECT DISTINCT * FROM stored_keys) s
    FULL JOIN offered o USING (entity, key)
    UNION ALL SELECT 'songplays', true, false FROM stored_songplays
    UNION ALL SELECT 'songplays', false, true FROM new_facts
)
SELECT entity AS table_name, count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (NOT was_stored) AS inserted,
       count(*) FILTER (was_stored AND was_offered AND entity = 'users') AS updated,
       count(*) FILTER (was_stored AND was_offered AND entity <> 'users') AS skipped,
       count(was_stored) AS rows_after
FROM unnest(['artists', 'songs', 'users', 'time', 'songplays']) AS star(entity)
LEFT JOIN merged USING (entity)
GROUP BY entity
