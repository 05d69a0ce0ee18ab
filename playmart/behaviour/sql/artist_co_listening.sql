WITH heard AS (
    SELECT userid, sessionid, artist, count(*) OVER (PARTITION BY artist) AS sessions
    FROM listens GROUP BY userid, sessionid, artist
)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS sessions_both, a.sessions AS sessions_a,
       b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT (userid, sessionid)) FROM heard) / (a.sessions * b.sessions) AS lift
FROM heard a JOIN heard b USING (userid, sessionid)
WHERE a.artist < b.artist
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
