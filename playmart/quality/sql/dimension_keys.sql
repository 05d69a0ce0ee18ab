-- The primary key of every dimension row, as text.
SELECT 'dim_users' AS table_name, user_id::VARCHAR AS key_value FROM dim_users
UNION ALL SELECT 'dim_songs', song_id FROM dim_songs
UNION ALL SELECT 'dim_artists', artist_id FROM dim_artists
UNION ALL SELECT 'dim_time', start_time::VARCHAR FROM dim_time
