WITH paid AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, user_id, artist_id, count(*) AS plays
    FROM songplays
    WHERE level = 'paid' AND start_time IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY ALL
), weighed AS (
    SELECT *, sum(plays) OVER whole_month AS month_plays, count(DISTINCT user_id) OVER whole_month AS month_users,
           sum(plays) OVER (PARTITION BY month_start, user_id) AS account_plays
    FROM paid
    WINDOW whole_month AS (PARTITION BY month_start)
)
SELECT month_start, artist_id, sum(plays)::BIGINT AS paid_plays, count(*) AS paying_listeners,
       sum(plays / month_plays) AS pro_rata_share, sum(plays / account_plays / month_users) AS user_centric_share
FROM weighed
GROUP BY ALL
