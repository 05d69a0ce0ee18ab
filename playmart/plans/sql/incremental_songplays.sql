-- Without the ids.
SELECT *, 1 AS batch_no FROM songplays
UNION ALL
SELECT *, 2 FROM (SELECT * FROM delivered_plays EXCEPT SELECT * FROM songplays)
