-- uses: user_events
SELECT user_id, session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT artist) FILTER (page = 'NextSong' AND artist <> '') AS artists,
       first(page ORDER BY ts, file_path, line_no) AS entry_page,
       last(page ORDER BY ts, file_path, line_no) AS exit_page,
       last(level ORDER BY ts, file_path, line_no) AS exit_level
FROM user_events
WHERE session_id <> 0
GROUP BY user_id, session_id
