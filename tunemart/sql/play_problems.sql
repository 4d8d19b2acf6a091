-- One row per play that names a user and checked column. problem is null where the value fits.
SELECT file_path, line_no,
       unnest(['user_id', 'ts', 'level']) AS column_name,
       unnest([
           CASE WHEN NOT regexp_full_match(user_id, '[0-9]{1,18}') THEN 'not_a_number' END,
           CASE WHEN ts IS NULL THEN 'missing' WHEN ts < 0 OR ts >= 100000000000000 THEN 'out_of_range' END,
           CASE WHEN length(level) > 4 THEN 'too_long' END
       ]) AS problem
FROM log_events
WHERE page = 'NextSong' AND user_id <> ''
