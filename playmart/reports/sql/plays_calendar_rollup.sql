SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END
           AS grain,
       year, month, day, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM songplays JOIN dim_time USING (start_time)
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0
