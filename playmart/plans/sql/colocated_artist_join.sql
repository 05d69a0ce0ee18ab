SELECT a.*,
       (SELECT count(*) FROM songplays p WHERE p.artist_id = a.artist_id) AS plays,
       (SELECT count(*) FROM dim_songs s WHERE s.artist_id = a.artist_id) AS song_rows
FROM dim_artists a SEMI JOIN songplays USING (artist_id)
