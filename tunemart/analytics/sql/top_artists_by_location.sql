SELECT f.location, row_number() OVER (PARTITION BY f.location ORDER BY count(*) DESC, artist_id) AS place,
       artist_id, a.name AS artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY f.location) AS share
FROM stored_songplays f
LEFT JOIN stored_artists a USING (artist_id)
WHERE f.location IS NOT NULL
GROUP BY f.location, artist_id, a.name
QUALIFY place <= 5
