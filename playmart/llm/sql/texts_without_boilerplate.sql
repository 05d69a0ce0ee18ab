SELECT doc_id, source, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT widespread), '') AS text,
       (count(*) FILTER (widespread))::INT AS lines_removed
FROM (SELECT *, trimmed != '' AND count(DISTINCT [source]) OVER (PARTITION BY trimmed) >= 10 AS widespread
      FROM document_lines)
GROUP BY doc_id, source
