-- Without the ids.
WITH waiting AS (SELECT * FROM timed_history ANTI JOIN staging_songs ON song = title AND artist = artist_name)
SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
       useragent AS user_agent
FROM waiting JOIN delivered_songs ON song = title AND artist = artist_name
EXCEPT
SELECT * FROM songplays
