WITH widths (table_name, column_name, width) AS (
    VALUES ('log_events', 'artist', 50), ('log_events', 'auth', 20), ('log_events', 'firstname', 50),
           ('log_events', 'gender', 1), ('log_events', 'lastname', 50), ('log_events', 'level', 4),
           ('log_events', 'location', 256), ('log_events', 'method', 3), ('log_events', 'page', 8),
           ('log_events', 'song', 50), ('log_events', 'useragent', 256), ('song_records', 'artist_id', 18),
           ('song_records', 'artist_location', 256), ('song_records', 'artist_name', 50),
           ('song_records', 'song_id', 18), ('song_records', 'title', 50)
), cells AS (
    SELECT column_name, value FROM log_events UNPIVOT (value FOR column_name IN (
        artist, auth, firstname, gender, lastname, level, location, method, page, song, useragent))
    UNION ALL
    SELECT column_name, value FROM song_records UNPIVOT (value FOR column_name IN (
        artist_id, artist_location, artist_name, song_id, title))
), shortened AS (
    SELECT *, cut(value, width) AS kept FROM widths LEFT JOIN cells USING (column_name)
)
SELECT table_name, column_name, width, count(*) FILTER (kept <> value) AS values_cut,
       coalesce(sum(strlen(value) - strlen(kept)), 0)::BIGINT AS bytes_lost, max(strlen(value)) AS max_bytes,
       count(DISTINCT value) AS distinct_before, count(DISTINCT kept) AS distinct_after
FROM shortened
GROUP BY ALL
