-- uses: union_spool_tables, accepted_spool_lines
WITH source AS (
    SELECT struct_pack(table_name, aar, mnd, dag, tim, prog, niva) AS forecast,
           list(list_transform([dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z, xx],
                               lambda v: coalesce(try_cast(v::VARCHAR AS DECIMAL(38, 2))::DOUBLE, v))) AS variants
    FROM forecast_rows GROUP BY forecast
)
SELECT file_path, table_name, count(*) AS data_lines,
       count(*) FILTER (list_contains(variants, [dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z, xx]))
           AS same_lines,
       count(variants) - same_lines AS changed_lines, data_lines - count(variants) AS unknown_lines
FROM (SELECT * EXCLUDE (niva) FROM union_spool_tables)
JOIN (SELECT file_path, line_no, numbers[list_position(names, 'NIVA')] AS niva FROM accepted_spool_lines)
    USING (file_path, line_no)
LEFT JOIN source ON forecast = struct_pack(table_name, aar, mnd, dag, tim, prog, niva)
GROUP BY file_path, table_name
