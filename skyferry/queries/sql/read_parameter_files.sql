-- uses: catalog_entries
SELECT file_name, line_no, fields[1] AS code, fields[2] AS source_unit, fields[3] AS valueparametername,
       fields[4] AS levelparametername, fields[5] AS groundlevelparametername, numbers[6] AS groundlevel,
       fields[7] AS unit
FROM catalog_entries WHERE file_name = 'parameters.txt'
UNION ALL
SELECT file_name, line_no, fields[1], fields[2], NULL, fields[3], NULL, NULL, fields[4]
FROM catalog_entries WHERE file_name = 'levels.txt'
