-- Each started song once, with the listen that follows it in its session.
SELECT userid, sessionid, ts, start_time, artist, song, max(length) FILTER (isfinite(length)) AS length,
       lead(ts) OVER w AS next_ts, lead(artist) OVER w AS next_artist, lead(song) OVER w AS next_song
FROM logged_events
WHERE page = 'NextSong' AND COLUMNS(['userid', 'sessionid', 'ts', 'artist', 'song']) IS NOT NULL
GROUP BY userid, sessionid, ts, start_time, artist, song
WINDOW w AS (PARTITION BY userid, sessionid ORDER BY ts, artist, song)
