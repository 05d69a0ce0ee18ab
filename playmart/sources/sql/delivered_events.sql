-- The good log records as staged, with their files.
WITH typed AS (
    SELECT v[1] AS artist, v[2] AS auth, v[3] AS firstname, v[4] AS gender,
           try_cast(v[5] AS INT) AS iteminsession, v[6] AS lastname, try_cast(v[7] AS DOUBLE) AS length,
           v[8] AS level, v[9] AS location, v[10] AS method, v[11] AS page,
           try_cast(v[12] AS DOUBLE) AS registration, try_cast(v[13] AS BIGINT) AS sessionid, v[14] AS song,
           try_cast(v[15] AS INT) AS status, try_cast(v[16] AS BIGINT) AS ts, v[17] AS useragent,
           try_cast(v[18] AS BIGINT) AS userid, file_path
    FROM judged_records
    WHERE source = 'log' AND reason IS NULL
)
SELECT * REPLACE (
    cut(artist, 50) AS artist, cut(auth, 20) AS auth, cut(firstname, 50) AS firstname, cut(gender, 1) AS gender,
    cut(lastname, 50) AS lastname, cut(level, 4) AS level, cut(location, 256) AS location,
    cut(method, 3) AS method, cut(page, 8) AS page, cut(song, 50) AS song, cut(useragent, 256) AS useragent
)
FROM typed
