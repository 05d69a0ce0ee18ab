WITH parts AS (
    SELECT *,
           CASE WHEN contains(user_agent, '/') THEN split_part(user_agent, '/', 1) END AS product,
           CASE WHEN contains(user_agent, '(') THEN substr(user_agent, strpos(user_agent, '(') + 1) END AS comment
    FROM songplays
)
SELECT coalesce(nullif(trim(product, ' '), ''), 'unknown') AS browser,
       coalesce(nullif(trim(split_part(split_part(comment, ';', 1), ')', 1), ' '), ''), 'unknown') AS os,
       count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
FROM parts
GROUP BY ALL
