SELECT artist, song, next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
FROM listens
WHERE artist <> next_artist OR song <> next_song
GROUP BY artist, song, next_artist, next_song
