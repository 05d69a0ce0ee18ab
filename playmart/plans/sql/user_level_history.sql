WITH levels AS (
    SELECT userid, ts, max(level) AS level FROM logged_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid AS user_id, (row_number() OVER w)::INT AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER w) AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY userid ORDER BY ts)
