-- uses: song_objects
SELECT file_path, generate_subscripts(pieces, 1) AS credit_no, song_id, nullif(unnest(pieces), '') AS credited_name
FROM (
    SELECT file_path, doc ->> 'song_id' AS song_id, string_split(doc ->> 'artist_name', ' feat. ') AS pieces
    FROM song_objects
    WHERE json_type(doc, '$.song_id') = 'VARCHAR' AND json_type(doc, '$.artist_name') = 'VARCHAR'
      AND (doc ->> 'song_id') <> '' AND (doc ->> 'artist_name') <> ''
)
