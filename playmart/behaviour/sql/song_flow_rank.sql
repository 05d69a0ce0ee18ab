WITH RECURSIVE tracks AS (
    SELECT artist, song, count(*) OVER () AS n, count(*) FILTER (artist <> next_artist OR song <> next_song) AS exits
    FROM listens GROUP BY artist, song
), ranks (iteration, artist, song, n, exits, score) AS (
    SELECT 0, *, 1 / n FROM tracks
    UNION ALL
    SELECT iteration + 1, r.artist, r.song, n, exits,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(CASE WHEN exits = 0 THEN score ELSE 0 END) OVER () / n)
    FROM ranks r
    LEFT JOIN (
        SELECT next_artist, next_song, sum(score * share) AS inflow
        FROM ranks JOIN track_transitions USING (artist, song) GROUP BY ALL
    ) ON next_artist = r.artist AND next_song = r.song
    WHERE iteration < 15
)
SELECT artist, song, score FROM ranks WHERE iteration = 15
