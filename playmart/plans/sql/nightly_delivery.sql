-- Each table's size after the history, and after the history and the delivery together.
WITH events AS (
    SELECT * FROM timed_history UNION ALL SELECT * FROM timed_delivery
), songs AS (
    SELECT * FROM staging_songs UNION ALL SELECT * EXCLUDE (file_path) FROM delivered_songs
), sizes (table_name, earlier, later) AS (VALUES
    ('staging_events', (SELECT count(*) FROM staging_events), (SELECT count(*) FROM events)),
    ('staging_songs', (SELECT count(*) FROM staging_songs), (SELECT count(*) FROM songs)),
    ('fact_songplay', (SELECT count(*) FROM songplays), (
        SELECT count(DISTINCT (start_time, userid, level, song_id, artist_id, sessionid, location, useragent))
        FROM events JOIN songs ON song = title AND artist = artist_name)),
    ('dim_users', (SELECT count(*) FROM dim_users), (
        SELECT count(DISTINCT (userid, firstname, lastname, gender, level)) FROM events WHERE userid IS NOT NULL)),
    ('dim_songs', (SELECT count(*) FROM dim_songs), (
        SELECT count(DISTINCT (song_id, title, artist_id, year, duration)) FROM songs WHERE song_id IS NOT NULL)),
    ('dim_artists', (SELECT count(*) FROM dim_artists), (
        SELECT count(DISTINCT (artist_id, artist_name, artist_location, artist_latitude, artist_longitude))
        FROM songs WHERE artist_id IS NOT NULL)),
    ('dim_time', (SELECT count(*) FROM dim_time), (SELECT count(DISTINCT start_time) FROM events)),
    ('current_users', (SELECT count(DISTINCT user_id) FROM dim_users), (SELECT count(DISTINCT userid) FROM events)),
    ('current_songs', (SELECT count(DISTINCT song_id) FROM dim_songs), (SELECT count(DISTINCT song_id) FROM songs)),
    ('daily_audience',
        (SELECT count(DISTINCT start_time::DATE) FROM timed_history WHERE page = 'NextSong' AND userid IS NOT NULL),
        (SELECT count(DISTINCT start_time::DATE) FROM events WHERE page = 'NextSong' AND userid IS NOT NULL)),
    ('daily_song_plays',
        (SELECT count(DISTINCT start_time::DATE || song_id) FROM songplays),
        (SELECT count(DISTINCT start_time::DATE || song_id)
         FROM events JOIN songs ON song = title AND artist = artist_name))
)
SELECT table_name, later - earlier AS rows_added, later AS row_count FROM sizes
