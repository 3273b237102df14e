-- uses: discover_tables, verify_migration
SELECT CASE grouping(tablemodelname, table_name) WHEN 0 THEN 'table' WHEN 1 THEN 'model' ELSE 'all' END AS grain,
       tablemodelname, table_name, count(*) AS table_count, count(failures) AS failed_tables,
       coalesce(sum(failures), 0)::BIGINT AS failure_count, count(failures) = 0 AS ok
FROM discover_tables LEFT JOIN (SELECT table_name, count(*) AS failures FROM verify_migration GROUP BY ALL)
    USING (table_name)
GROUP BY ROLLUP (tablemodelname, table_name)
