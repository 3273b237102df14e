-- uses: screen_spools, create_load_files, keyed_store
WITH facts AS (
    SELECT file_path, struct_pack(dataprovider, namespace, placename, reference_time, valid_from, valid_to,
                                  value_parameter, level_parameter, level_from, level_to) AS fact_key
    FROM create_load_files
)
SELECT file_path, table_name, if(status = 'accepted', 'loaded', status) AS status,
       (SELECT count(*) FROM facts WHERE facts.file_path = s.file_path) AS fact_count,
       (SELECT count(*) FROM facts ANTI JOIN keyed_store USING (fact_key) WHERE facts.file_path = s.file_path)
           AS added_count
FROM screen_spools s
