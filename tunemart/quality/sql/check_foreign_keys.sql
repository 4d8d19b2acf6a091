-- uses: stored_keys, stored_references
SELECT child_table || '.' || column_name AS relationship, key AS missing_key, count(*) AS child_rows
FROM stored_references
ANTI JOIN stored_keys USING (entity, key)
GROUP BY ALL
