-- uses: log_objects
WITH read_keys AS (
    SELECT ['song', 'artist', 'userId', 'firstName', 'lastName', 'gender', 'level', 'sessionId', 'location',
            'userAgent', 'ts', 'page'] AS names
), mentions AS (
    SELECT file_path, doc, names, unnest(list_distinct(json_keys(doc) || names)) AS key_name
    FROM (SELECT *, (SELECT names FROM read_keys) AS names FROM log_objects WHERE doc IS NOT NULL)
)
SELECT key_name,
       CASE coalesce(json_type(doc, '/' || key_name), 'missing')
           WHEN 'missing' THEN 'missing' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
       END AS json_type,
       list_contains(names, key_name) AS is_read,
       count(*) AS line_count, min(file_path) AS first_file, max(file_path) AS last_file
FROM mentions
GROUP BY ALL
