WITH winners AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS as_of_ts
    FROM (SELECT * FROM timed_history UNION ALL SELECT * FROM timed_delivery)
    WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC
    ) = 1
)
SELECT w.*,
       CASE WHEN s.user_id IS NULL THEN 'inserted'
            WHEN [w.first_name, w.last_name, w.gender, w.level]
                 IS DISTINCT FROM [s.first_name, s.last_name, s.gender, s.level] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN current_users s ON s.user_id = w.user_id
