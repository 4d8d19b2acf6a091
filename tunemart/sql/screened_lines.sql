-- uses: log_objects
-- Log lines with their set values by key, and the reason why they cannot be staged, if any.
SELECT *, CASE
           WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
           WHEN doc IS NULL THEN 'malformed'
           WHEN NOT is_play THEN NULL
           WHEN NOT regexp_full_match(fields['userId'], '[0-9]{1,18}') THEN 'bad_user'
           WHEN NOT coalesce(regexp_full_match(CAST(json_extract(doc, '$.ts') AS VARCHAR), '[0-9]{1,14}'), false)
               THEN 'bad_ts'
       END AS reason
FROM (
    SELECT *, coalesce(fields['page'] = 'NextSong' AND fields['userId'] IS NOT NULL, false) AS is_play
    FROM log_objects
    LEFT JOIN (
        SELECT file_path, line_no, map(list(e.key), list(json_extract_string(e.value, '$'))) AS fields
        FROM log_objects, json_each(doc) e
        WHERE CAST(e.value AS VARCHAR) NOT IN ('null', '""', 'false', '0', '0.0', '-0.0')
        GROUP BY file_path, line_no
    ) USING (file_path, line_no)
)
