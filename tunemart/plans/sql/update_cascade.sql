-- uses: stored_keys, stored_references
WITH unrivalled AS (
    SELECT *
    FROM (
        SELECT DISTINCT entity, old_key, new_key
        FROM key_changes
        WHERE op = 'rekey' AND old_key IS NOT NULL AND new_key IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY entity, old_key) = 1 AND count(*) OVER (PARTITION BY entity, new_key) = 1
)
SELECT r.child_table, r.child_key, r.column_name, c.old_key, c.new_key
FROM unrivalled c
JOIN stored_references r ON r.entity = c.entity AND r.key = c.old_key
WHERE EXISTS (FROM stored_keys k WHERE k.entity = c.entity AND k.key = c.old_key)
  AND NOT EXISTS (FROM stored_keys k WHERE k.entity = c.entity AND k.key = c.new_key)
  AND CASE c.entity
      WHEN 'users' THEN CAST(TRY_CAST(new_key AS BIGINT) AS VARCHAR) = new_key
      WHEN 'time' THEN strftime(try_strptime(new_key, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = new_key
      ELSE length(new_key) BETWEEN 1 AND 18
  END
