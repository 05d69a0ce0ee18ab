WITH touched AS (
    SELECT DISTINCT start_time::DATE AS day FROM delivered_plays WHERE song_id IS NOT NULL
)
SELECT start_time::DATE AS play_date, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       day IS NOT NULL AS refreshed
FROM (SELECT * FROM songplays UNION SELECT * FROM delivered_plays) LEFT JOIN touched ON day = start_time::DATE
WHERE start_time IS NOT NULL AND song_id IS NOT NULL
GROUP BY ALL
