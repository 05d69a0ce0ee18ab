WITH texts AS (
    SELECT 'log' AS source, file_path, line_text AS text FROM log_lines
    UNION ALL
    SELECT 'song', file_path, file_text FROM song_files
), entries AS (
    SELECT *, unnest(list_distinct(CASE WHEN json_valid(text) THEN json_keys(text) END)) AS json_key FROM texts
)
SELECT source, json_key,
       CASE json_type(text, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS records, count(DISTINCT file_path) AS files,
       bool_or(CASE source
           WHEN 'log' THEN '$[''' || json_key || ''']' IN (SELECT json_path FROM log_json_paths)
           ELSE json_key IN ('num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
                             'artist_name', 'song_id', 'title', 'duration', 'year') END) AS mapped
FROM entries
GROUP BY 1, 2, 3
