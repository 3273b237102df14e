-- The facts that the load rules give, with their origin and their key as one value.
-- uses: source_cells
SELECT source_cells.* EXCLUDE (all_times_valid),
       struct_pack(dataprovider, namespace, placename, reference_time, valid_from, valid_to,
                   value_parameter, level_parameter, level_from, level_to) AS fact_key
FROM source_cells JOIN station_catalog ON synop = placename
WHERE all_times_valid AND reference_time > fromtime::TIMESTAMP
