SELECT artist, song, count(*) AS event_rows, count(DISTINCT userid) AS listeners,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'missing_name'
            WHEN artist IN (SELECT artist_name FROM staging_songs) THEN 'unknown_song'
            ELSE 'unknown_artist' END AS reason
FROM staging_events ANTI JOIN staging_songs ON song = title AND artist = artist_name
WHERE page = 'NextSong'
GROUP BY artist, song
