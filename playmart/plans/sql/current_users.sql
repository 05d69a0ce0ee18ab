SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS as_of_ts,
       min(ts) OVER (PARTITION BY userid) AS first_seen_ts
FROM timed_history
WHERE userid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC
) = 1
