WITH counts AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays
    FROM songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
), chart AS (
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS position,
           song_id, plays
    FROM counts QUALIFY position <= 10
)
SELECT *,
       (SELECT p.position FROM chart p
        WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS previous_position,
       (SELECT count(*) FROM chart p
        WHERE p.song_id = c.song_id AND p.week_start <= c.week_start)::INT AS weeks_on_chart
FROM chart c
