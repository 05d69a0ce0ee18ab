WITH marked AS (
    SELECT userid, ts, page, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS after_pause
    FROM distinct_events WHERE userid IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY ts) AS spell_no FROM marked
)
SELECT userid AS user_id, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS song_events
FROM numbered
GROUP BY userid, spell_no
