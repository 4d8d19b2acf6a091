-- uses: plays
WITH forms AS (
    SELECT text, nullif(trim(regexp_replace(lower(nfc_normalize(text)), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS form
    FROM (SELECT unnest([song, artist]) AS text FROM plays UNION SELECT unnest([title, artist_name]) FROM song_records)
), wanted AS (
    SELECT p.file_path, p.line_no, s.form AS song_form, a.form AS artist_form
    FROM plays p
    JOIN forms s ON s.text = p.song
    JOIN forms a ON a.text = p.artist
    ANTI JOIN song_records ON title = p.song AND artist_name = p.artist
), offered AS (
    SELECT r.file_path AS song_path, r.song_id, r.artist_id, s.form AS song_form, a.form AS artist_form
    FROM song_records r
    JOIN forms s ON s.text = r.title
    JOIN forms a ON a.text = r.artist_name
)
SELECT file_path, line_no, first(song_id ORDER BY song_path) AS song_id,
       first(artist_id ORDER BY song_path) AS artist_id, count(*) AS candidates
FROM wanted
JOIN offered USING (song_form, artist_form)
GROUP BY file_path, line_no
