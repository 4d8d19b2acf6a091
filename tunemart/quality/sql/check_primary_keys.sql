-- uses: stored_keys
SELECT table_name, key AS key_value, if(key IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count
FROM (
    SELECT 'stored_' || entity AS table_name, key FROM stored_keys
    UNION ALL SELECT 'stored_songplays', CAST(songplay_id AS VARCHAR) FROM stored_songplays
    UNION ALL SELECT 'song_records', nullif(song_id, '') FROM song_records
)
GROUP BY table_name, key
HAVING key IS NULL OR count(*) > 1
