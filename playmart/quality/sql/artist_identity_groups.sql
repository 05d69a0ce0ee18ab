WITH RECURSIVE links AS (
    SELECT DISTINCT a.artist_id AS one, b.artist_id AS other
    FROM song_records a JOIN song_records b USING (artist_name)
    WHERE artist_name <> '' AND a.artist_id <> b.artist_id
), reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM song_records WHERE artist_id IS NOT NULL
    UNION
    SELECT artist_id, other FROM reach JOIN links ON one = reached
)
SELECT artist_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY 1
