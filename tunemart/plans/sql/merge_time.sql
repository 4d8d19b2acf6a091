-- uses: new_time
SELECT DISTINCT *, false AS inserted FROM stored_time
UNION ALL
SELECT *, true FROM new_time ANTI JOIN stored_time USING (start_time)
