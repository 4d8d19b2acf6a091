SELECT file_date, event_date, file_date - event_date AS days_late, count(*) AS events,
       count(DISTINCT file_path) AS file_count
FROM (
    SELECT file_path,
           TRY_CAST(regexp_extract(file_path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 2) AS DATE) AS file_date,
           CASE WHEN ts >= 0 AND ts < 100000000000000 THEN CAST(make_timestamp(ts * 1000) AS DATE) END AS event_date
    FROM log_events
)
GROUP BY file_date, event_date
