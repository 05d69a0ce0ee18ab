SELECT * REPLACE (
    cut(artist_id, 18) AS artist_id, cut(artist_location, 256) AS artist_location,
    cut(artist_name, 50) AS artist_name, cut(song_id, 18) AS song_id, cut(title, 50) AS title
)
FROM song_records
