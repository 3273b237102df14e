-- uses: write_spools, source_tables, timed_rows, sound_parameter_entries, level_parameters, keyed_store
SELECT *, struct_pack(dataprovider, namespace, placename, reference_time, valid_from, valid_to, value_parameter,
                      level_parameter, level_from, level_to)::VARCHAR
          NOT IN (SELECT fact_key::VARCHAR FROM keyed_store) AS added
FROM (
    SELECT table_name, dataprovider, '1,2,3' AS namespace, station AS placename,
           valid_time - to_hours(prog) AS reference_time, valid_time AS valid_from, valid_time AS valid_to,
           valueparametername AS value_parameter, coalesce(level_name, groundlevelparametername) AS level_parameter,
           if(level_name IS NULL, groundlevel, niva * level_factor + level_addend) AS level_from,
           level_from AS level_to, number * coalesce(factor, 1) + coalesce(addend, 0) AS value
    FROM (SELECT DISTINCT *, try(make_date(aar, mnd, dag)) + to_hours(tim) AS valid_time FROM write_spools)
    UNPIVOT (number FOR name IN (dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z, xx))
    JOIN sound_parameter_entries ON file_name = 'parameters.txt' AND code = replace(upper(name), '_', '.')
    LEFT JOIN conversions USING (source_unit, unit)
    JOIN source_tables USING (table_name)
    LEFT JOIN level_parameters USING (level_code)
    JOIN station_catalog ON synop = station
    WHERE code NOT IN (SELECT code FROM parameter_catalog) AND dataprovider IS NOT NULL AND header_ok
      AND table_name NOT IN (SELECT table_name FROM timed_rows WHERE valid_time IS NULL)
      AND reference_time > fromtime::TIMESTAMP
)
