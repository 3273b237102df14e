-- The file and the group of each staged fact whose group no stored fact has.
-- uses: staged_facts, keyed_store
SELECT file_path, struct_pack(dataprovider, namespace, placename,
           lead_hours := date_sub('hour', reference_time, valid_from),
                              value_parameter, level_parameter, level_from, level_to) AS fact_group
FROM (SELECT file_path, fact_key.* FROM staged_facts UNION ALL SELECT NULL, fact_key.* FROM keyed_store)
QUALIFY bool_and(file_path IS NOT NULL) OVER (PARTITION BY fact_group)
