SELECT file_path, line_no,
       nullif(f[1], '') AS artist_id, nullif(f[2], '') AS artist_name, nullif(f[3], '') AS artist_location,
       TRY_CAST(f[4] AS DECIMAL(38, 18)) AS artist_latitude, TRY_CAST(f[5] AS DECIMAL(38, 18)) AS artist_longitude,
       nullif(f[6], '') AS song_id, nullif(f[7], '') AS title,
       TRY_CAST(f[8] AS INT) AS year, TRY_CAST(f[9] AS DECIMAL(38, 18)) AS duration
FROM (SELECT *, string_split(line, chr(9)) AS f FROM song_tsv_lines)
WHERE len(f) = 9
  AND (f[8] = '' OR regexp_full_match(f[8], '[+-]?[0-9]+') AND year IS NOT NULL)
  AND list_bool_and([
      n = '' OR regexp_full_match(n, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(n AS DECIMAL(38, 18)) IS NOT NULL
      FOR n IN [f[4], f[5], f[9]]
  ])
