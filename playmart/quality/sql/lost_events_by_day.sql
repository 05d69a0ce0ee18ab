WITH items AS (
    SELECT sessionid, iteminsession::BIGINT AS item, min(ts) AS ts, min(day) AS day, max(userid) AS userid
    FROM logged_events WHERE sessionid IS NOT NULL AND iteminsession >= 0 GROUP BY 1, 2
), gaps AS (
    SELECT *, lag(item, 1, -1) OVER in_order AS item_before, lag(ts) OVER in_order AS ts_before,
           lag(userid) OVER in_order AS user_before
    FROM items WINDOW in_order AS (PARTITION BY sessionid ORDER BY item)
), homes AS (
    SELECT stray.iteminsession,
           first(gaps.sessionid ORDER BY least(abs(stray.ts - gaps.ts), abs(stray.ts - ts_before)), gaps.sessionid)
           AS home
    FROM (SELECT *, row_number() OVER () AS event_no FROM distinct_events WHERE sessionid IS NULL) AS stray
    JOIN gaps ON stray.iteminsession > item_before AND stray.iteminsession < item
    WHERE least(abs(stray.ts - gaps.ts), abs(stray.ts - ts_before)) <= 3600000
      AND (stray.userid IS NULL OR stray.userid IN (gaps.userid, user_before))
    GROUP BY event_no, stray.iteminsession
), sessions AS (
    SELECT sessionid, min(day) AS session_date, max(item) + 1 AS sent, sent - count(*) AS absent FROM items GROUP BY 1
), credited AS (
    SELECT *, least(absent,
        (SELECT count(DISTINCT iteminsession) FROM homes WHERE home = sessions.sessionid)
        + (SELECT count(*) FROM distinct_events AS event
           WHERE event.sessionid = sessions.sessionid AND coalesce(iteminsession, -1) < 0)) AS damaged
    FROM sessions
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (absent > damaged) AS incomplete_sessions,
       sum(sent)::BIGINT AS events_sent, sum(damaged)::BIGINT AS events_damaged,
       sum(absent - damaged)::BIGINT AS events_lost, sum(absent - damaged) / sum(sent) AS loss_rate
FROM credited
GROUP BY session_date
