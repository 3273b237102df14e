-- uses: source_cells, merge_station_catalog
SELECT if(reference_time > merged.fromtime::TIMESTAMP, 'add', 'remove') AS direction,
       source_cells.* EXCLUDE (code, source_value, factor, addend, all_times_valid)
FROM source_cells
JOIN merge_station_catalog merged ON merged.synop = placename
LEFT JOIN station_catalog earlier ON earlier.synop = placename
WHERE all_times_valid
  AND coalesce(reference_time > merged.fromtime::TIMESTAMP,
      false) != coalesce(reference_time > earlier.fromtime::TIMESTAMP, false)
