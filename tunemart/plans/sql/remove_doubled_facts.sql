SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id), count(*) AS copies
FROM stored_songplays
GROUP BY ALL
HAVING count(*) > 1
