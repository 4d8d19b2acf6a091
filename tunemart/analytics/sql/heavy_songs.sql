-- uses: plays
SELECT song, artist, count(*) AS plays, CAST(sum(count(*)) OVER () AS BIGINT) AS total_plays
FROM plays
WHERE song <> '' AND artist <> ''
GROUP BY song, artist
QUALIFY count(*) * 5000 >= total_plays
