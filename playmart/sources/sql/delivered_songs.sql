-- The good song files as staged, with their paths.
WITH typed AS (
    SELECT try_cast(v[1] AS INT) AS num_songs, v[2] AS artist_id, try_cast(v[3] AS DOUBLE) AS artist_latitude,
           try_cast(v[4] AS DOUBLE) AS artist_longitude, v[5] AS artist_location, v[6] AS artist_name,
           v[7] AS song_id, v[8] AS title, try_cast(v[9] AS DOUBLE) AS duration,
           try_cast(v[10] AS INT) AS year, file_path
    FROM judged_records
    WHERE source = 'song' AND reason IS NULL
)
SELECT * REPLACE (
    cut(artist_id, 18) AS artist_id, cut(artist_location, 256) AS artist_location,
    cut(artist_name, 50) AS artist_name, cut(song_id, 18) AS song_id, cut(title, 50) AS title
)
FROM typed
