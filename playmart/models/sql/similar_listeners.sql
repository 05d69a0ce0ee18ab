WITH heard AS (
    SELECT userid, artist, song, count(*) OVER (PARTITION BY userid) AS tracks
    FROM listens GROUP BY userid, artist, song
)
SELECT a.userid AS user_a, b.userid AS user_b, count(*) AS shared_tracks,
       count(*) / (a.tracks + b.tracks - count(*)) AS jaccard
FROM heard a JOIN heard b USING (artist, song)
WHERE a.userid < b.userid AND a.tracks >= 5 AND b.tracks >= 5
GROUP BY a.userid, b.userid, a.tracks, b.tracks
HAVING jaccard >= 0.5
