SELECT a.artist_id, name, count(p.artist_id) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs_played,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM (SELECT artist_id, min(name) AS name FROM dim_artists GROUP BY 1) a
LEFT JOIN songplays p ON p.artist_id = a.artist_id
GROUP BY ALL
