SELECT * EXCLUDE (log_date) REPLACE (
    cut(artist, 50) AS artist, cut(auth, 20) AS auth, cut(firstname, 50) AS firstname, cut(gender, 1) AS gender,
    cut(lastname, 50) AS lastname, cut(level, 4) AS level, cut(location, 256) AS location,
    cut(method, 3) AS method, cut(page, 8) AS page, cut(song, 50) AS song, cut(useragent, 256) AS useragent
)
FROM log_events
