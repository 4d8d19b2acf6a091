-- uses: stored_keys, stored_references
SELECT entity AS table_name, key AS added_key, count(*) AS child_rows
FROM stored_references
ANTI JOIN stored_keys USING (entity, key)
GROUP BY entity, key
