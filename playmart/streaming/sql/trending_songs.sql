WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, artist, song
    FROM listens
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song))::INT AS position,
       artist, song, count(*) AS listens
FROM windowed
GROUP BY window_start, artist, song
QUALIFY position <= 10
