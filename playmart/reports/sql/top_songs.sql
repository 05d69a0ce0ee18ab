WITH counts AS (
    SELECT song_id, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM songplays WHERE song_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY plays DESC, song_id, artist_id))::INT AS position, song_id, artist_id,
       (SELECT min(title) FROM dim_songs s WHERE s.song_id = c.song_id AND s.artist_id = c.artist_id) AS title,
       (SELECT min(name) FROM dim_artists a WHERE a.artist_id = c.artist_id) AS artist_name, plays, listeners
FROM counts c
QUALIFY position <= 100
