WITH steps AS (
    SELECT DISTINCT sessionid, ts, iteminsession, page FROM logged_events
    WHERE sessionid IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
), moves AS (
    SELECT page AS from_page,
           lead(page) OVER (PARTITION BY sessionid ORDER BY ts, iteminsession NULLS FIRST, page) AS to_page
    FROM steps
)
SELECT *, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves
GROUP BY from_page, to_page
