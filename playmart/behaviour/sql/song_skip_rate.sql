SELECT artist, song, count(*) AS judged, count(*) FILTER (next_ts - ts < 500 * length) AS skipped,
       skipped / judged AS skip_rate
FROM listens
WHERE length > 0 AND next_ts IS NOT NULL
GROUP BY artist, song
