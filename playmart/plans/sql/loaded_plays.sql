-- The fact table, without its ids, after loading only the delivered log and song files.
SELECT DISTINCT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
       useragent AS user_agent
FROM timed_delivery JOIN delivered_songs ON song = title AND artist = artist_name
