SELECT CAST(floor(latitude / 10) * 10 AS INT) AS lat_cell, CAST(floor(longitude / 10) * 10 AS INT) AS lon_cell,
       count(DISTINCT artist_id) AS artists, count(songplay_id) AS plays, count(DISTINCT user_id) AS listeners
FROM stored_artists
LEFT JOIN stored_songplays USING (artist_id)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
