SELECT date_trunc('hour', start_time) AS hour_start, level, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS song_events, count(*) FILTER (status >= 400) AS error_events,
       count(DISTINCT userid) AS users
FROM distinct_events
WHERE ts IS NOT NULL
GROUP BY ALL
