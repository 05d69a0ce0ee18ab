SELECT *, 1 AS batch_no FROM dim_time
UNION ALL
SELECT DISTINCT start_time, hour(start_time)::INT, day(start_time)::INT, week(start_time)::INT,
       month(start_time)::INT, year(start_time)::INT, dayofweek(start_time)::INT, 2
FROM timed_delivery ANTI JOIN dim_time USING (start_time)
WHERE start_time IS NOT NULL
