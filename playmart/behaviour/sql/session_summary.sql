SELECT userid AS user_id, sessionid AS session_id, epoch_ms(min(ts)) AS started_at,
       max(ts) - min(ts) AS duration_ms, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS song_events, count(*) FILTER (status >= 400) AS error_events,
       list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[1] AS entry_page,
       list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[-1] AS exit_page
FROM distinct_events
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
