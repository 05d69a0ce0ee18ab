-- Delivered events with their start time. A time outside the years 1 to 9999 is null.
SELECT * EXCLUDE (file_path), epoch_ms(ts - ts % 1000) AS start_time
FROM (
    SELECT * REPLACE (CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN ts END AS ts)
    FROM delivered_events
)
