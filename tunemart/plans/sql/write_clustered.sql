-- uses: stored_references
WITH ends AS (
    SELECT unnest(['first', 'last']) AS probe, unnest([least_id, greatest_id]) AS songplay_id
    FROM (SELECT min(songplay_id) AS least_id, max(songplay_id) AS greatest_id FROM stored_songplays)
), lookups AS (
    SELECT unnest(if(column_name = 'artist_id', ['songplays', 'songs'], ['songplays'])) AS table_name,
           column_name, probe, key AS lookup_value
    FROM ends
    JOIN stored_references ON child_table = 'songplays' AND child_key = CAST(songplay_id AS VARCHAR)
)
SELECT *,
       (
           SELECT count(*) FROM stored_references r
           WHERE r.child_table = l.table_name AND r.column_name = l.column_name AND r.key = l.lookup_value
       ) AS matching_rows,
       if(table_name = 'songs', (SELECT count(*) FROM stored_songs), (SELECT count(*) FROM stored_songplays))
           AS table_rows
FROM lookups l
