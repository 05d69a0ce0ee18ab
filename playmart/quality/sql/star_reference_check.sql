WITH links AS (
    SELECT 'dim_users' AS table_name, user_id::VARCHAR AS key_value FROM songplays
    UNION ALL SELECT 'dim_songs', song_id FROM songplays
    UNION ALL SELECT 'dim_artists', artist_id FROM songplays
    UNION ALL SELECT 'dim_time', start_time::VARCHAR FROM songplays
), followed AS (
    SELECT *, (SELECT count(*) FROM dimension_keys k
               WHERE k.table_name = l.table_name AND k.key_value = l.key_value) AS targets
    FROM links l
)
SELECT dimension, count(targets) AS fact_rows, count(targets) - count(key_value) AS null_key_rows,
       count(key_value) FILTER (targets = 0) AS orphan_rows, count(*) FILTER (targets > 1) AS ambiguous_rows,
       coalesce(sum(targets), 0)::BIGINT AS joined_rows
FROM (VALUES ('dim_users'), ('dim_songs'), ('dim_artists'), ('dim_time')) d(dimension)
LEFT JOIN followed ON table_name = dimension
GROUP BY dimension
