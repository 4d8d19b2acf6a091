-- uses: new_users
SELECT *
FROM new_users
JOIN (SELECT user_id, max(start_time) AS last_played, count(*) AS plays FROM valid_plays GROUP BY user_id)
    USING (user_id)
