-- uses: plays
WITH marked AS (
    SELECT user_id, level, start_time, row_number() OVER in_order AS position,
           level IS DISTINCT FROM lag(level) OVER in_order AS changed
    FROM plays
    WHERE level <> ''
    WINDOW in_order AS (PARTITION BY user_id ORDER BY start_time, file_path, line_no)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY user_id ORDER BY position) AS period_no FROM marked
)
SELECT user_id, period_no, level, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY user_id ORDER BY period_no) AS valid_to, count(*) AS plays
FROM numbered
GROUP BY user_id, period_no, level
