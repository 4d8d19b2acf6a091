-- uses: plays
-- DuckDB measures edits in bytes, so the non-ASCII characters of a pair first become unused ASCII ones.
WITH unmatched AS (
    SELECT song, artist, count(*) AS plays
    FROM plays
    ANTI JOIN song_records ON title = song AND artist_name = artist
    WHERE song <> '' AND artist <> ''
    GROUP BY song, artist
), pairs AS (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(song || title, '[^\x00-\x7f]')), '') AS wide,
           array_to_string(
               [chr(c) FOR c IN CAST(range(1, 128) AS INT[]) IF NOT contains(song || title, chr(c))], ''
           ) AS unused
    FROM unmatched
    JOIN song_records ON artist_name = artist AND title <> '' AND abs(length(title) - length(song)) <= 2
)
SELECT song, artist, title, song_id,
       levenshtein(translate(song, wide, unused), translate(title, wide, unused)) AS distance, plays
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY distance, file_path) = 1
