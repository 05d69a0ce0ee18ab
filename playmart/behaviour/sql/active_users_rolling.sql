WITH active AS (
    SELECT DISTINCT userid, day, min(day) OVER (PARTITION BY userid) AS first_day
    FROM logged_events WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT activity_date, count(DISTINCT userid) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT userid) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT userid) AS users_28d,
       count(DISTINCT userid) FILTER (first_day = activity_date) AS new_users
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY 1
