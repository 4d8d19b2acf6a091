-- uses: log_objects
WITH mentions AS (
    SELECT 'request' AS kind, old_key AS spelled FROM key_changes WHERE entity = 'users' AND op = 'delete'
    UNION ALL SELECT 'user', CAST(user_id AS VARCHAR) FROM stored_users
    UNION ALL SELECT 'fact', CAST(user_id AS VARCHAR) FROM stored_songplays
    UNION ALL SELECT 'event', user_id FROM log_events
    UNION ALL SELECT 'line', doc ->> 'userId' FROM log_objects
)
SELECT CAST(spelled AS BIGINT) AS user_id, count(*) FILTER (kind = 'request') AS requests,
       count(*) FILTER (kind = 'user') AS user_rows, count(*) FILTER (kind = 'fact') AS fact_rows,
       count(*) FILTER (kind = 'event') AS event_rows, count(*) FILTER (kind = 'line') AS line_rows
FROM mentions
WHERE regexp_full_match(spelled, '[0-9]{1,18}')
GROUP BY ALL
HAVING requests > 0
