-- uses: song_objects
-- Song files with their set values by key, and the reason why they cannot be staged, if any.
SELECT *, CASE
           WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
           WHEN doc IS NULL THEN 'malformed'
           WHEN NOT regexp_full_match(fields['year'], '[+-]?[0-9]+')
               OR TRY_CAST(coalesce(fields['year'], '0') AS INT) IS NULL
               OR TRY_CAST(coalesce(fields['duration'], '0') AS DECIMAL(38, 18)) IS NULL
               OR TRY_CAST(coalesce(fields['artist_latitude'], '0') AS DECIMAL(38, 18)) IS NULL
               OR TRY_CAST(coalesce(fields['artist_longitude'], '0') AS DECIMAL(38, 18)) IS NULL
               THEN 'bad_number'
       END AS reason
FROM song_objects
LEFT JOIN (
    SELECT file_path, map(list(e.key), list(json_extract_string(e.value, '$'))) AS fields
    FROM song_objects, json_each(doc) e
    WHERE CAST(e.value AS VARCHAR) NOT IN ('null', '""', 'false', '0', '0.0', '-0.0')
    GROUP BY file_path
) USING (file_path)
