-- The files that a load picks up, with their JSON object, which is null if the body is anything else.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
FROM song_files
WHERE regexp_matches(file_path, '(^|/)[^./][^/]*\.json$')
