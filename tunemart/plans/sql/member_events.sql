SELECT * FROM log_events WHERE user_id <> ''
