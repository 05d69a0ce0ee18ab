SELECT weekday, hour, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT start_time::DATE) AS active_days
FROM songplays JOIN dim_time USING (start_time)
GROUP BY ALL
