WITH star_columns AS (
    SELECT table_name[8:] AS table_name, column_name, data_type
    FROM information_schema.columns
    WHERE table_name IN ('stored_songplays', 'stored_users', 'stored_songs', 'stored_artists', 'stored_time')
), cells AS (
    SELECT 'songplays' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_songplays) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'users', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_users) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'songs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_songs) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'artists', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_artists) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'time', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_time) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), counted AS (
    -- Only numbers sort otherwise than their text.
    SELECT table_name, column_name, v, n,
           {'number': CASE WHEN data_type SIMILAR TO '.*INT|DECIMAL.*' THEN v::DECIMAL(38, 5) ELSE 0 END, 'text': v} AS key
    FROM star_columns
    LEFT JOIN (SELECT table_name, column_name, v, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows, count(v) AS distinct_values,
       first(v ORDER BY key) FILTER (v IS NOT NULL) AS least_value,
       first(v ORDER BY key DESC) FILTER (v IS NOT NULL) AS greatest_value,
       first(v ORDER BY n DESC, key) FILTER (v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_rows
FROM counted
GROUP BY table_name, column_name
