WITH songs AS (
    SELECT song_id, max(year) AS year, max(duration) FILTER (isfinite(duration)) AS duration
    FROM dim_songs GROUP BY 1
)
SELECT CASE WHEN year > 0 THEN year - year % 10 END AS decade, count(DISTINCT s.song_id) AS songs,
       count(DISTINCT p.song_id) AS songs_played, count(p.song_id) AS plays,
       coalesce(sum(duration) FILTER (p.song_id IS NOT NULL AND duration > 0), 0) / 3600 AS hours_played
FROM songs s LEFT JOIN songplays p ON p.song_id = s.song_id
GROUP BY 1
