WITH entries AS (
    SELECT userid, min(ts) AS entered, min(day) AS entry_day FROM logged_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level = 'free' GROUP BY 1
), views AS (
    SELECT *, (SELECT min(ts) FROM logged_events e
               WHERE e.userid = u.userid AND page = 'Upgrade' AND ts >= entered) AS viewed
    FROM entries u
), payments AS (
    SELECT *,
           (SELECT min(ts) FROM logged_events e WHERE e.userid = u.userid AND level = 'paid' AND ts > entered) AS paid,
           (SELECT min(ts) FROM logged_events e
            WHERE e.userid = u.userid AND level = 'paid' AND ts > viewed) AS paid_after_view
    FROM views u
)
SELECT date_trunc('week', entry_day)::DATE AS entry_week, count(*) AS free_users, count(viewed) AS viewed_upgrade,
       count(paid) AS converted, count(paid_after_view) AS converted_after_view,
       avg(paid - entered) / 86400000 AS mean_days_to_convert
FROM payments
GROUP BY 1
