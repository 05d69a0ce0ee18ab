SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song))::INT
           AS position,
       next_artist, next_song, transitions, share
FROM track_transitions
QUALIFY position <= 3
