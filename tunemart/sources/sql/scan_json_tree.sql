SELECT file_path, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
       len(string_split(file_path, '/')) - 1 AS depth, strlen(body) AS size_bytes
FROM song_files
WHERE regexp_matches(file_path, '(^|/)[^./][^/]*\.json$')
