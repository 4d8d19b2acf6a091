-- uses: stored_keys, stored_references
WITH usage AS (
    SELECT entity, key, count(*) FILTER (child_table = 'songplays') AS facts,
           count(*) FILTER (child_table = 'songs') AS songs
    FROM stored_references
    GROUP BY entity, key
)
SELECT r.request_id, r.entity, r.old_key, coalesce(u.facts, 0) AS fact_refs, coalesce(u.songs, 0) AS song_refs,
       CASE WHEN k.key IS NULL THEN 'absent' WHEN u.key IS NOT NULL THEN 'refused' ELSE 'deleted' END AS outcome
FROM key_changes r
LEFT JOIN usage u ON u.entity = r.entity AND u.key = r.old_key
LEFT JOIN (SELECT DISTINCT * FROM stored_keys) k ON k.entity = r.entity AND k.key = r.old_key
WHERE r.op = 'delete'
