WITH stored AS (
    SELECT * FROM dim_songs
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY year DESC, CASE WHEN isfinite(duration) THEN duration END DESC, title DESC, artist_id DESC,
                 duration DESC
    ) = 1
), delivered AS (
    SELECT song_id, title, artist_id, year, duration
    FROM delivered_songs JOIN song_files USING (file_path)
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT d.*, CASE WHEN s.song_id IS NULL THEN 'inserted' WHEN s IS DISTINCT FROM d THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM delivered d LEFT JOIN stored s ON s.song_id = d.song_id
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN delivered USING (song_id)
