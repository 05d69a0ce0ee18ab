-- Each field of each log record as sent.
WITH records AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' ELSE false END AS is_object
    FROM log_lines
    WHERE regexp_matches(line_text, '[^ \t\r\n]')
), columns (column_no, column_name, column_type) AS (
    VALUES (1, 'artist', 'text'), (2, 'auth', 'text'), (3, 'firstname', 'text'), (4, 'gender', 'text'),
           (5, 'iteminsession', 'int'), (6, 'lastname', 'text'), (7, 'length', 'double'), (8, 'level', 'text'),
           (9, 'location', 'text'), (10, 'method', 'text'), (11, 'page', 'text'),
           (12, 'registration', 'double'), (13, 'sessionid', 'bigint'), (14, 'song', 'text'),
           (15, 'status', 'int'), (16, 'ts', 'bigint'), (17, 'useragent', 'text'), (18, 'userid', 'bigint')
)
SELECT 'log' AS source, file_path, line_no, line_text AS raw_text, is_object, columns.*,
       CASE WHEN is_object THEN line_text ->> ('/' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1)) END AS sent
FROM records, columns LEFT JOIN log_json_paths USING (column_no)
