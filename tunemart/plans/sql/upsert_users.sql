-- uses: new_users
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM stored_users) THEN 'updated' ELSE 'inserted' END AS outcome
FROM new_users
UNION ALL
SELECT *, 'kept' FROM stored_users ANTI JOIN new_users USING (user_id)
