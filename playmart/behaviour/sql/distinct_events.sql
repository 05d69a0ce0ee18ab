SELECT DISTINCT * EXCLUDE (log_date) FROM logged_events
