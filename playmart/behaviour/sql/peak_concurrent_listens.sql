WITH seconds AS (
    SELECT start_time + to_seconds(unnest(range(floor(length)::BIGINT))) AS second
    FROM listens WHERE length BETWEEN 1 AND 86400
)
SELECT date_trunc('hour', second) AS hour_start, count(*) AS peak_listens, second AS peak_at
FROM seconds
GROUP BY second
QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', second) ORDER BY count(*) DESC, second) = 1
