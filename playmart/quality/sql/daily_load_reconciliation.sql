WITH matched AS (
    SELECT start_time::DATE AS event_date, page,
           (SELECT count(*) FROM staging_songs WHERE song = title AND artist = artist_name) AS records
    FROM timed_history
)
SELECT event_date, count(*) AS event_rows, count(*) FILTER (page = 'NextSong') AS song_rows,
       count(*) FILTER (records > 0) AS matched_rows,
       count(*) FILTER (page = 'NextSong' AND records = 0) AS lost_song_rows,
       sum(records)::BIGINT AS joined_rows,
       (SELECT count(*) FROM songplays WHERE start_time::DATE IS NOT DISTINCT FROM event_date) AS fact_rows
FROM matched
GROUP BY event_date
