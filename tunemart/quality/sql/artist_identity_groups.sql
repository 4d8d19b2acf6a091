WITH RECURSIVE credited AS (
    SELECT * FROM song_records WHERE artist_id <> ''
), links AS (
    SELECT a.artist_id, b.artist_id AS other FROM credited a JOIN credited b USING (artist_name) WHERE artist_name <> ''
    UNION
    SELECT a.artist_id, b.artist_id FROM credited a JOIN credited b USING (song_id) WHERE song_id <> ''
), reachable AS (
    SELECT artist_id, artist_id AS other FROM credited
    UNION
    SELECT r.artist_id, l.other FROM reachable r JOIN links l ON l.artist_id = r.other
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY artist_id
