-- uses: new_facts
-- Which fact gets which id is left open.
SELECT row_number() OVER () AS songplay_id, * EXCLUDE (file_path, line_no, song_path) FROM new_facts
