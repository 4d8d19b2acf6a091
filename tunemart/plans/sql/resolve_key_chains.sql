-- Chains are walked backwards from their ends, which never reaches a cycle.
WITH RECURSIVE links AS (
    SELECT entity, old_key, arg_max(new_key, request_id) AS new_key
    FROM key_changes
    WHERE op = 'rekey' AND entity <> '' AND old_key <> '' AND new_key <> '' AND old_key <> new_key
    GROUP BY entity, old_key
), ending AS (
    SELECT entity, old_key, new_key AS final_key, CAST(1 AS BIGINT) AS hops
    FROM links l
    WHERE NOT EXISTS (FROM links n WHERE n.entity = l.entity AND n.old_key = l.new_key)
    UNION ALL
    SELECT l.entity, l.old_key, e.final_key, e.hops + 1
    FROM links l
    JOIN ending e ON e.entity = l.entity AND e.old_key = l.new_key
)
SELECT entity, old_key, final_key, hops, hops IS NULL AS cyclic
FROM links
LEFT JOIN ending USING (entity, old_key)
