WITH places AS (
    SELECT artist_id,
           min([lattitude, longitude]) FILTER (abs(lattitude) <= 90 AND abs(longitude) <= 180) AS place
    FROM dim_artists GROUP BY 1
)
SELECT (floor(place[1] / 5) * 5)::INT AS cell_lat, (floor(place[2] / 5) * 5)::INT AS cell_lon,
       count(DISTINCT a.artist_id) AS artists, count(DISTINCT p.artist_id) AS artists_played,
       count(p.artist_id) AS plays
FROM places a LEFT JOIN songplays p ON p.artist_id = a.artist_id
GROUP BY 1, 2
