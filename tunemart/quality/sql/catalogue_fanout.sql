-- uses: plays
SELECT *, plays * (records - 1) AS surplus_facts
FROM (
    SELECT title, artist_name, count(*) AS records, count(DISTINCT nullif(song_id, '')) AS song_ids,
           count(DISTINCT nullif(artist_id, '')) AS artist_ids,
           (SELECT count(*) FROM plays WHERE song = title AND artist = artist_name) AS plays
    FROM song_records
    WHERE title <> '' AND artist_name <> ''
    GROUP BY title, artist_name
    HAVING count(*) > 1
)
