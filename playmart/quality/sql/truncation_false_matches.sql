WITH heard AS (
    SELECT artist, song, count(*) AS event_rows, cut(artist, 50) AS cut_artist, cut(song, 50) AS cut_title
    FROM log_events GROUP BY artist, song
), listed AS (
    SELECT artist_name, title, count(*) AS song_rows, cut(artist_name, 50) AS cut_artist,
           cut(title, 50) AS cut_title
    FROM song_records GROUP BY artist_name, title
)
SELECT artist, song, artist_name, title, event_rows, song_rows
FROM heard JOIN listed USING (cut_artist, cut_title)
WHERE artist <> artist_name OR song <> title
