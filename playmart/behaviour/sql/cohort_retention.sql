WITH members AS (
    SELECT userid, date_trunc('week', epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_week
    FROM logged_events WHERE userid IS NOT NULL AND registration IS NOT NULL GROUP BY 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users FROM members
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_no, count(DISTINCT userid) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM sized JOIN logged_events USING (userid)
WHERE page = 'NextSong' AND day >= cohort_week
GROUP BY 1, 2, 4
