WITH details AS (
    SELECT artist_id, file_path, unnest(['name', 'location']) AS attribute,
           unnest([nullif(artist_name, ''), nullif(artist_location, '')]) AS value
    FROM song_records
    WHERE artist_id <> ''
), compared AS (
    SELECT *, first_value(value) OVER (PARTITION BY artist_id, attribute ORDER BY file_path) AS kept_value,
           count(value) OVER (PARTITION BY artist_id, attribute, value) AS uses
    FROM details
)
SELECT artist_id, attribute, kept_value, first(value ORDER BY uses DESC, value) AS common_value,
       count(DISTINCT value) AS variants, count(*) AS records,
       count(value) FILTER (value IS DISTINCT FROM kept_value) AS discarded
FROM compared
GROUP BY artist_id, attribute, kept_value
HAVING bool_or(value IS DISTINCT FROM kept_value)
