WITH heard AS (
    SELECT song AS title, artist AS artist_name, count(*) AS event_rows FROM staging_events GROUP BY ALL
), listed AS (
    SELECT title, artist_name, count(*) AS song_rows, count(DISTINCT song_id) AS song_ids
    FROM staging_songs GROUP BY ALL
)
SELECT *, event_rows * song_rows AS joined_rows
FROM heard JOIN listed USING (title, artist_name)
WHERE song_rows > 1
