WITH gendered AS (
    SELECT *, (SELECT min(gender) FROM dim_users u WHERE u.user_id = p.user_id AND u.level = p.level) AS gender
    FROM songplays p
)
SELECT gender, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER () AS share
FROM gendered
GROUP BY gender, level
