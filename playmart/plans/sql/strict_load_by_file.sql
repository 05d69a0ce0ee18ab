SELECT file_path, count(line_no) AS records, count(reason) AS bad_records,
       CASE WHEN bad_records > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CASE WHEN bad_records > 0 THEN 0 ELSE records END AS rows_loaded
FROM (SELECT DISTINCT file_path FROM log_lines)
LEFT JOIN (SELECT * FROM judged_records WHERE source = 'log') USING (file_path)
GROUP BY file_path
