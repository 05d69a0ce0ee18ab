SELECT * EXCLUDE (v) FROM judged_records WHERE reason IS NOT NULL
