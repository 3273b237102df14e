-- uses: source_cells
SELECT source_cells.* EXCLUDE (code, source_value, factor, addend, all_times_valid)
FROM source_cells JOIN station_catalog ON synop = placename
WHERE reference_time > fromtime::TIMESTAMP
