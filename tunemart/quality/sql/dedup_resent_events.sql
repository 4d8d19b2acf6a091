SELECT file_path, line_no, user_id, session_id, item_in_session, ts, page, count(*) OVER same_event AS copies
FROM log_events
WINDOW same_event AS (
    PARTITION BY artist, auth, first_name, gender, item_in_session, last_name, level, location, method, page,
                 registration, session_id, song, status, ts, user_agent, user_id
)
QUALIFY row_number() OVER (same_event ORDER BY file_path, line_no) = 1
