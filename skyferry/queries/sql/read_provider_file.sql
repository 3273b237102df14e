-- uses: catalog_entries
SELECT line_no, fields[1] AS dataprovider, fields[2] AS tablemodelname, fields[3] AS shortmodelname
FROM catalog_entries WHERE file_name = 'providers.txt'
