-- uses: new_users
SELECT * FROM new_users
