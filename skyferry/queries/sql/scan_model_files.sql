-- uses: staged_lines
SELECT tablemodelname, kind, file_path, table_name, line_count
FROM (SELECT tablemodelname, unnest(['spool', 'load']) AS kind FROM provider_catalog)
LEFT JOIN (
    SELECT tablemodelname, kind, file_path, table_name, count(line) AS line_count FROM staged_lines GROUP BY ALL
) USING (tablemodelname, kind)
