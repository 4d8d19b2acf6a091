-- uses: log_objects
SELECT file_path, line_no, nullif(doc ->> 'artist', '') AS artist, nullif(doc ->> 'auth', '') AS auth,
       nullif(doc ->> 'firstName', '') AS first_name, nullif(doc ->> 'gender', '') AS gender,
       TRY_CAST(numbers[1] AS INT) AS item_in_session, nullif(doc ->> 'lastName', '') AS last_name,
       nullif(doc ->> 'level', '') AS level, nullif(doc ->> 'location', '') AS location,
       nullif(doc ->> 'method', '') AS method, nullif(doc ->> 'page', '') AS page,
       TRY_CAST(numbers[2] AS BIGINT) AS registration, TRY_CAST(numbers[3] AS BIGINT) AS session_id,
       nullif(doc ->> 'song', '') AS song, TRY_CAST(numbers[4] AS INT) AS status, TRY_CAST(numbers[5] AS BIGINT) AS ts,
       nullif(doc ->> 'userAgent', '') AS user_agent, nullif(doc ->> 'userId', '') AS user_id
FROM (
    SELECT *, json_extract_string(doc, ['itemInSession', 'registration', 'sessionId', 'status', 'ts']) AS numbers
    FROM log_objects
    WHERE doc IS NOT NULL
)
WHERE list_bool_and([regexp_full_match(coalesce(n, ''), '([+-]?[0-9]+)?') FOR n IN numbers])
  AND len([n FOR n IN numbers IF n <> '']) = list_count([item_in_session, registration, session_id, status, ts])
