WITH candidates AS (
    SELECT e.ts AS start_time, nullif(e.user_id, '') AS user_id, nullif(e.level, '') AS level,
           nullif(s.song_id, '') AS song_id, nullif(s.artist_id, '') AS artist_id,
           nullif(e.session_id, 0) AS session_id, nullif(e.location, '') AS location,
           nullif(trim(e.user_agent, '"'), '') AS user_agent
    FROM log_events e
    JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong' AND e.song <> '' AND e.artist <> ''
), counts AS (
    SELECT count(*) AS rows_checked, count(COLUMNS(*)) FROM candidates
)
SELECT column_name, column_name IN ('start_time', 'user_id', 'song_id', 'artist_id') AS required, rows_checked,
       rows_checked - present AS null_rows, NOT required OR null_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME column_name VALUE present)
