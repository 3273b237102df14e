-- uses: source_tables
SELECT tablemodelname, table_name, station, model = tablemodelname AS own_model
FROM source_tables JOIN provider_catalog ON starts_with(table_name, tablemodelname || '_')
WHERE in_dictionary
