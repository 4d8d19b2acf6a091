-- uses: staged_plays
SELECT * REPLACE (CAST(session_id AS BIGINT) AS session_id)
FROM staged_plays
WHERE coalesce(length(level), 0) <= 4 AND coalesce(regexp_full_match(session_id, '[0-9]{1,18}'), true)
