WITH started AS (
    SELECT ts, userid, sessionid, artist, song, max(length) FILTER (isfinite(length)) AS length
    FROM timed_history WHERE page = 'NextSong' GROUP BY ALL
)
SELECT epoch_ms(ts) AS start_time, userid AS user_id, sessionid AS session_id, artist, song, song_id, artist_id,
       count(DISTINCT song_id) OVER play AS candidates
FROM started LEFT JOIN staging_songs ON song = title AND artist = artist_name AND song_id IS NOT NULL
WINDOW play AS (PARTITION BY ts, userid, sessionid, artist, song)
QUALIFY row_number() OVER (
    play ORDER BY CASE WHEN isfinite(duration) THEN abs(duration - length) END, song_id, artist_id
) = 1
