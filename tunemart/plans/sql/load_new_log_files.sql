-- uses: new_facts
SELECT file_path, CASE WHEN file_path < 'log_data/2024/12' THEN 1 ELSE 2 END AS loaded_run, count(*) AS events,
       (SELECT count(*) FROM valid_plays p WHERE p.file_path = e.file_path) AS plays,
       (SELECT count(*) FROM new_facts f WHERE f.file_path = e.file_path) AS facts
FROM log_events e
GROUP BY file_path
