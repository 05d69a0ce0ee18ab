-- The uncut log with each event's start time and day. A time outside the years 1 to 9999 is null.
SELECT *, epoch_ms(ts - ts % 1000) AS start_time, start_time::DATE AS day
FROM (
    SELECT * REPLACE (
        CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN ts END AS ts,
        CASE WHEN registration BETWEEN -62135596800000 AND 253402300799999 THEN registration END AS registration
    )
    FROM log_events
)
