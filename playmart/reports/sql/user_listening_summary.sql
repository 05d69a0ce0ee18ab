WITH favourites AS (
    SELECT user_id, artist_id AS top_artist_id FROM songplays WHERE artist_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
       count(DISTINCT session_id) AS sessions, count(DISTINCT start_time::DATE) AS active_days,
       min(start_time) AS first_play, max(start_time) AS last_play, top_artist_id
FROM songplays LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
