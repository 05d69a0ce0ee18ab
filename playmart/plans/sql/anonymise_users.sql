WITH lapsed AS (
    SELECT userid FROM log_events GROUP BY userid HAVING (SELECT max(log_date) FROM log_events) - max(log_date) > 30
)
SELECT start_time, if(userid IS NULL, user_id, NULL) AS user_id, level, song_id, artist_id,
       if(userid IS NULL, session_id, NULL) AS session_id, if(userid IS NULL, location, NULL) AS location,
       if(userid IS NULL, user_agent, NULL) AS user_agent
FROM songplays LEFT JOIN lapsed ON userid = user_id
