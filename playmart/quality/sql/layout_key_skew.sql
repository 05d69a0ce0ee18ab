WITH counts (table_name, key_column, is_null, n) AS (
    SELECT 'fact_songplay', 'artist_id', artist_id IS NULL, count(*) FROM songplays GROUP BY artist_id
    UNION ALL SELECT 'fact_songplay', 'user_id', user_id IS NULL, count(*) FROM songplays GROUP BY user_id
    UNION ALL SELECT 'dim_users', 'user_id', user_id IS NULL, count(*) FROM dim_users GROUP BY user_id
    UNION ALL SELECT 'dim_songs', 'artist_id', artist_id IS NULL, count(*) FROM dim_songs GROUP BY artist_id
    UNION ALL SELECT 'dim_artists', 'artist_id', artist_id IS NULL, count(*) FROM dim_artists GROUP BY artist_id
    UNION ALL SELECT 'dim_time', 'start_time', start_time IS NULL, count(*) FROM dim_time GROUP BY start_time
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key_column ORDER BY n DESC) AS place FROM counts
), candidates (table_name, key_column) AS (
    VALUES ('fact_songplay', 'artist_id'), ('fact_songplay', 'user_id'), ('dim_users', 'user_id'),
           ('dim_songs', 'artist_id'), ('dim_artists', 'artist_id'), ('dim_time', 'start_time')
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count,
       coalesce(sum(n) FILTER (is_null), 0)::BIGINT AS null_rows, coalesce(max(n), 0) AS heaviest_rows,
       coalesce(sum(n) FILTER (place <= 10), 0)::BIGINT AS top10_rows, max(n) / sum(n) AS heaviest_share
FROM candidates LEFT JOIN ranked USING (table_name, key_column)
GROUP BY ALL
