-- uses: accepted_spool_lines, value_parameters
SELECT file_path, dataprovider, '1,2,3' AS namespace, synop AS placename,
       valid_time - to_hours(wholes[5]) AS reference_time, valid_time AS valid_from, valid_time AS valid_to,
       valueparametername AS value_parameter,
       if(level_code IS NULL, groundlevelparametername, level_name) AS level_parameter,
       if(level_code IS NULL, groundlevel, numbers[6] * level_factor + level_addend) AS level_from,
       level_from AS level_to,
       number * factor + addend AS value
FROM (
    SELECT *, unnest(names) AS code, unnest(numbers) AS number
    FROM (SELECT DISTINCT ON (file_path, line) * FROM accepted_spool_lines)
)
JOIN value_parameters USING (code)
JOIN provider_catalog p ON p.tablemodelname = regexp_extract(table_name, '^(.*)_', 1)
JOIN station_catalog ON synop = regexp_extract(table_name, '[^_]*$')
WHERE number IS NOT NULL AND reference_time > fromtime::TIMESTAMP
