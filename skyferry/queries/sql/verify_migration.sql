-- uses: source_tables, discover_tables, check_presence, reconcile_counts, compare_values
SELECT table_name, 'identity' AS check_name, NULL::INT AS valid_year, NULL::VARCHAR AS code, NULL::INT AS niva,
       NULL::BIGINT AS source_rows, NULL::BIGINT AS fact_count
FROM source_tables WHERE NOT checkable AND table_name IN (SELECT table_name FROM discover_tables)
UNION ALL
SELECT table_name, 'presence', if(first_year = last_year, first_year, NULL), NULL, NULL, source_rows, fact_count
FROM check_presence WHERE NOT ok
UNION ALL
SELECT * FROM (
    SELECT table_name, 'count', valid_year, code, NULL, source_rows, fact_count FROM reconcile_counts WHERE NOT ok
    UNION ALL
    SELECT table_name, verdict, valid_year, code, niva, source_rows, fact_count FROM compare_values
    WHERE verdict != 'ok'
) finer
WHERE NOT EXISTS (
    SELECT 1 FROM check_presence p WHERE NOT ok AND p.table_name = finer.table_name AND valid_year BETWEEN first_year
               AND last_year
)
