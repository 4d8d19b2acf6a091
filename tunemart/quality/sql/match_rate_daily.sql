-- uses: plays
WITH judged AS (
    SELECT CAST(start_time AS DATE) AS play_date, coalesce(song <> '' AND artist <> '', false) AS is_named,
           (SELECT count(*) FROM song_records WHERE title = song AND artist_name = artist) AS records,
           EXISTS (FROM song_records WHERE artist_name = artist) AS artist_known
    FROM plays
)
SELECT play_date, count(*) AS plays, count(*) FILTER (NOT is_named) AS unnamed,
       count(*) FILTER (is_named AND records > 0) AS matched,
       count(*) FILTER (is_named AND records = 0 AND artist_known) AS unknown_title,
       count(*) FILTER (is_named AND NOT artist_known) AS unknown_artist,
       CAST(sum(if(is_named, records, 0)) AS BIGINT) AS joined_rows,
       count(*) FILTER (is_named AND records > 0) / count(*) AS match_rate
FROM judged
GROUP BY play_date
