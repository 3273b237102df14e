-- uses: source_tables, level_parameters
SELECT table_name, column_no, column_name,
       CASE WHEN column_no <= 5 THEN 'key'
            WHEN column_no = 6 AND level_name IS NOT NULL THEN 'level'
            WHEN code IS NOT NULL THEN 'parameter'
            ELSE 'ignored' END AS column_role,
       if(column_role = 'parameter', valueparametername, NULL) AS value_parameter,
       level_name IS NOT NULL AS upper_air,
       header_ok
FROM source_columns
JOIN source_tables USING (table_name)
LEFT JOIN level_parameters USING (level_code)
LEFT JOIN parameter_catalog ON code = column_name
