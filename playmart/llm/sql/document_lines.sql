SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
FROM (SELECT doc_id, source, generate_subscripts(lines, 1) AS position, unnest(lines) AS line
      FROM (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents))
