-- uses: source_tables, level_parameters
SELECT DISTINCT table_name, niva, level_name AS level_parameter, niva * level_factor + level_addend AS level_value
FROM forecast_rows JOIN source_tables USING (table_name) JOIN level_parameters USING (level_code)
WHERE niva IS NOT NULL
