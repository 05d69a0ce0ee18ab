WITH names AS (
    SELECT artist_id, artist_name AS name FROM staging_songs WHERE artist_name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
), locations AS (
    SELECT artist_id, artist_location AS location FROM staging_songs WHERE artist_location <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
), places AS (
    SELECT artist_id, artist_latitude AS lattitude, artist_longitude AS longitude
    FROM staging_songs WHERE isfinite(artist_latitude) AND isfinite(artist_longitude) GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude
    ) = 1
)
SELECT artist_id, name, location, lattitude, longitude, variants
FROM (SELECT artist_id, count(*) AS variants FROM dim_artists GROUP BY 1)
LEFT JOIN names USING (artist_id) LEFT JOIN locations USING (artist_id) LEFT JOIN places USING (artist_id)
