-- Each field of each song file as sent.
WITH records AS (
    SELECT *, CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'OBJECT' ELSE false END AS is_object
    FROM song_files
    WHERE regexp_matches(file_text, '[^ \t\r\n]')
), columns (column_no, column_name, column_type) AS (
    VALUES (1, 'num_songs', 'int'), (2, 'artist_id', 'text'), (3, 'artist_latitude', 'double'),
           (4, 'artist_longitude', 'double'), (5, 'artist_location', 'text'), (6, 'artist_name', 'text'),
           (7, 'song_id', 'text'), (8, 'title', 'text'), (9, 'duration', 'double'), (10, 'year', 'int')
)
SELECT 'song' AS source, file_path, 1::BIGINT AS line_no, file_text AS raw_text, is_object, columns.*,
       CASE WHEN is_object THEN file_text ->> ('/' || column_name) END AS sent
FROM records, columns
