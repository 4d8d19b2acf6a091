-- uses: fitting_plays
WITH batch AS (
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender, level
    FROM fitting_plays
    ORDER BY start_time DESC, file_path DESC, line_no DESC
)
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM stored_users) THEN 'updated' ELSE 'inserted' END AS outcome
FROM batch
UNION ALL
SELECT *, 'kept' FROM stored_users ANTI JOIN batch USING (user_id)
