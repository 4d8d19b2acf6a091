-- uses: new_facts
-- Which new fact gets which id is left open.
SELECT *, false AS appended FROM stored_songplays
UNION ALL
SELECT (SELECT coalesce(max(songplay_id), 0) FROM stored_songplays) + row_number() OVER (),
       * EXCLUDE (file_path, line_no, song_path), true
FROM new_facts
