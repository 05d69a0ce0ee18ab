WITH counts AS (
    SELECT trim(regexp_extract(location, ',([^,]*)$', 1), ' ') AS state, artist_id, count(*) AS plays
    FROM songplays WHERE artist_id IS NOT NULL AND state <> '' GROUP BY ALL
)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY plays DESC, artist_id))::INT AS position,
       artist_id, (SELECT min(name) FROM dim_artists a WHERE a.artist_id = c.artist_id) AS name, plays,
       plays / sum(plays) OVER (PARTITION BY state) AS share
FROM counts c
QUALIFY position <= 5
