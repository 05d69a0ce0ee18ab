WITH new AS (
    SELECT * EXCLUDE (log_date), min(log_date) AS log_date FROM logged_events GROUP BY ALL
), delivered AS (
    SELECT log_date, count(*) AS delivered_rows FROM log_events GROUP BY 1
)
SELECT d.log_date, delivered_rows, count(n.log_date) AS new_events,
       delivered_rows - new_events AS repeated_rows,
       count(n.log_date) FILTER (day IS NULL) AS undated_events,
       count(*) FILTER (day < n.log_date) AS late_events,
       count(*) FILTER (n.log_date - day > 7) AS late_over_week,
       greatest(max(n.log_date - day), 0)::INT AS max_days_late
FROM delivered d LEFT JOIN new n ON n.log_date = d.log_date
GROUP BY 1, 2
