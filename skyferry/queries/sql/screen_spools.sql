-- uses: parsed_spool_lines
SELECT file_path, table_name,
       CASE WHEN NOT regexp_matches(table_name, '(^|_)[0-9]+$') THEN 'non_numeric_station'
            WHEN regexp_extract(table_name, '[^_]*$') NOT IN (SELECT synop
                FROM station_catalog) THEN 'station_not_listed'
            WHEN regexp_extract(table_name, '^(.*)_', 1) NOT IN (SELECT tablemodelname
                FROM provider_catalog) THEN 'unknown_model'
            WHEN NOT bool_or(is_header) THEN 'no_header'
            WHEN NOT bool_or(is_data) THEN 'no_rows'
            WHEN bool_or(malformed) THEN 'malformed_row'
            WHEN bool_or(bad_header) THEN 'bad_header'
            WHEN bool_or(is_data AND valid_time IS NULL) THEN 'invalid_time'
            ELSE 'accepted' END AS status,
       count(*) FILTER (is_data) AS data_lines
FROM parsed_spool_lines GROUP BY file_path, table_name
