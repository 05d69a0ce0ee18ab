-- Every delivered record with its values in column order, and the reason to refuse it, if any.
WITH sent_values AS (
    SELECT * FROM log_values UNION ALL SELECT * FROM song_values
), checked AS (
    SELECT *,
           regexp_matches(sent, '[^ ]') AND NOT CASE column_type
               WHEN 'text' THEN true
               WHEN 'double' THEN regexp_full_match(sent, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                                  AND coalesce(isfinite(try_cast(sent AS DOUBLE)), false)
               WHEN 'int' THEN regexp_full_match(sent, ' *[+-]?\d+ *') AND try_cast(sent AS INT) IS NOT NULL
               ELSE regexp_full_match(sent, ' *[+-]?\d+ *') AND try_cast(sent AS BIGINT) IS NOT NULL
           END AS fails
    FROM sent_values
)
SELECT source, file_path, line_no,
       CASE WHEN NOT is_object THEN 'not_object' WHEN bool_or(fails) THEN 'bad_number' END AS reason,
       arg_min(column_name, column_no) FILTER (fails) AS column_name,
       raw_text,
       list(sent ORDER BY column_no) AS v
FROM checked
GROUP BY source, file_path, line_no, raw_text, is_object
