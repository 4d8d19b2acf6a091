SELECT DISTINCT * FROM stored_time
