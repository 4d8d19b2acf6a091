-- uses: new_artists, new_songs
SELECT *
FROM (
    SELECT 'artists' AS table_name, artist_id AS key_value,
           unnest(['name', 'location', 'latitude', 'longitude']) AS column_name,
           unnest([s.name, s.location, s.latitude::VARCHAR, s.longitude::VARCHAR]) AS stored_value,
           unnest([f.name, f.location, f.latitude::VARCHAR, f.longitude::VARCHAR]) AS fresh_value
    FROM stored_artists s
    JOIN new_artists f USING (artist_id)
    UNION ALL
    SELECT 'songs', song_id, unnest(['title', 'artist_id', 'year', 'duration']),
           unnest([s.title, s.artist_id, s.year::VARCHAR, s.duration::VARCHAR]),
           unnest([f.title, f.artist_id, f.year::VARCHAR, f.duration::VARCHAR])
    FROM stored_songs s
    JOIN new_songs f USING (song_id)
    UNION ALL
    SELECT 'time', strftime(t, '%Y-%m-%d %H:%M:%S'), unnest(['hour', 'day', 'week', 'month', 'year', 'weekday']),
           unnest([hour, day, week, month, year]::VARCHAR[] || [weekday::VARCHAR]),
           unnest([hour(t), day(t), week(t), month(t), year(t)]::VARCHAR[] || [(isodow(t) <= 5)::VARCHAR])
    FROM (SELECT DISTINCT *, start_time AS t FROM stored_time)
)
WHERE stored_value IS DISTINCT FROM fresh_value
