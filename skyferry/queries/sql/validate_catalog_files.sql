-- uses: catalog_entries, read_station_file, read_provider_file, read_parameter_files, conversions
WITH entries AS (
    SELECT 'stations.txt' AS file_name, line_no, synop AS entry_key, fromtime IS NULL AS lacking, false AS unknown_units
    FROM read_station_file
    UNION ALL
    SELECT 'providers.txt', line_no, tablemodelname, dataprovider IS NULL, false FROM read_provider_file
    UNION ALL
    SELECT file_name, line_no, code, if(file_name = 'levels.txt', levelparametername, valueparametername) IS NULL,
           source_unit != unit AND factor IS NULL
    FROM read_parameter_files LEFT JOIN conversions USING (source_unit, unit)
)
SELECT * FROM (
    SELECT file_name, line_no, unnest([
        if(NOT complete, 'field_count', NULL),
        if(entry_key IS NULL, 'missing_key', NULL),
        if(uses > 1, 'repeated_key', NULL),
        if(lacking, 'missing_value', NULL),
        if(unknown_units, 'unknown_conversion', NULL)
    ]) AS problem
    FROM (SELECT *, count(entry_key) OVER (PARTITION BY file_name, entry_key) AS uses FROM entries)
    JOIN catalog_entries USING (file_name, line_no)
)
WHERE problem IS NOT NULL
