WITH spans AS (
    SELECT min(start_time) AS begins, max(start_time) AS ends
    FROM stored_songplays
    WHERE session_id IS NOT NULL
    GROUP BY user_id, session_id
), loads AS (
    SELECT begins, (SELECT count(*) FROM spans o WHERE s.begins BETWEEN o.begins AND o.ends) AS open_sessions
    FROM spans s
)
SELECT CAST(begins AS DATE) AS start_date, count(*) AS sessions, max(open_sessions) AS peak,
       first(begins ORDER BY open_sessions DESC, begins) AS peak_time
FROM loads
GROUP BY start_date
