-- uses: screen_tables, screen_spools, load_file_status, normalize_forecasts, create_load_files, read_load_files
WITH screened AS (
    SELECT table_name, 1 AS step, 'source' AS kind, nullif(status, 'no_rows') AS status, row_count FROM screen_tables
    UNION ALL
    SELECT table_name, 2, 'spool', status, 0 FROM screen_spools
    UNION ALL
    SELECT split_part(split_part(file_path, '/', -1), '.', 1), 3, 'load file', replace(status, 'loaded', 'accepted'), 0
    FROM load_file_status
)
SELECT table_name, sum(row_count)::BIGINT AS source_rows,
       count(*) FILTER (step = 2) AS spools, count(*) FILTER (step = 2 AND status != 'accepted') AS rejected_spools,
       count(*) FILTER (step = 3) AS load_files,
       count(*) FILTER (step = 3 AND status != 'accepted') AS rejected_load_files,
       first(kind || ': ' || status ORDER BY step, status) FILTER (status != 'accepted') AS problem,
       coalesce(max(facts), 0) AS stored_count,
       CASE WHEN bool_or(whole) THEN 'loaded'
            WHEN stored_count > 0 THEN 'partly_loaded'
            WHEN load_files > rejected_load_files THEN 'converted'
            WHEN spools > 0 THEN 'extracted'
            ELSE 'waiting' END AS stage
FROM screened
LEFT JOIN (
    SELECT table_name, count(stored_at) AS facts, bool_and(stored_at IS NOT NULL) AS whole
    FROM (
        SELECT DISTINCT coalesce(table_name, split_part(split_part(file_path, '/', -1), '.', 1)) AS table_name,
            struct_pack(dataprovider, namespace, placename, value_parameter, level_parameter, level_from, level_to) AS s
        FROM (FROM normalize_forecasts UNION ALL BY NAME FROM create_load_files UNION ALL BY NAME FROM read_load_files)
    )
    LEFT JOIN stored_facts
        ON s = struct_pack(dataprovider, namespace, placename, value_parameter, level_parameter, level_from, level_to)
    GROUP BY table_name
) USING (table_name)
GROUP BY table_name
