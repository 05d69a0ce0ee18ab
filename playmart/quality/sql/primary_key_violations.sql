SELECT table_name, key_value, count(*) AS row_count FROM dimension_keys GROUP BY ALL HAVING count(*) > 1
