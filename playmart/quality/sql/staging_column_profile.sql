WITH event_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), song_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_songs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT 'staging_events' AS table_name, column_name, column_type FROM (DESCRIBE log_events)
    WHERE column_name <> 'log_date'
    UNION ALL
    SELECT 'staging_songs', column_name, column_type FROM (DESCRIBE song_records)
), cells AS (
    SELECT table_name, column_name, present, value,
           CASE WHEN column_type <> 'VARCHAR' THEN value::DOUBLE END AS number
    FROM described
    LEFT JOIN (SELECT *, 1 AS present FROM event_cells UNION ALL SELECT *, 1 FROM song_cells) USING (column_name)
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE value END) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
