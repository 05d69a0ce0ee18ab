SELECT p.*,
       (SELECT min(title) FROM dim_songs s WHERE s.song_id = p.song_id) AS title,
       (SELECT min(name) FROM dim_artists a WHERE a.artist_id = p.artist_id) AS artist_name,
       (SELECT min(gender) FROM dim_users u WHERE u.user_id = p.user_id) AS gender,
       year, month, weekday, hour
FROM songplays p LEFT JOIN dim_time USING (start_time)
