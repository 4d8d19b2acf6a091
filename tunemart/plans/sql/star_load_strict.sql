-- uses: song_problems, play_problems
SELECT column_name AS rule_name, count(file_path) AS rows_checked, count(problem) AS violations,
       min(file_path) FILTER (problem IS NOT NULL) AS first_file, sum(count(problem)) OVER () = 0 AS published
FROM unnest([
    'user_id', 'ts', 'level', 'song_id', 'artist_id', 'year', 'duration', 'artist_latitude', 'artist_longitude'
]) AS rules(column_name)
LEFT JOIN (FROM song_problems UNION ALL BY NAME FROM play_problems) USING (column_name)
GROUP BY column_name
