-- The cells of the distinct, validly timed rows of well-formed tables, as facts, before any station is looked up.
-- uses: source_tables, timed_rows, value_parameters, level_parameters
SELECT table_name, dataprovider, '1,2,3' AS namespace, station AS placename,
       reference_time, valid_time AS valid_from, valid_time AS valid_to, valueparametername AS value_parameter,
       if(level_name IS NULL, groundlevelparametername, level_name) AS level_parameter,
       if(level_name IS NULL, groundlevel, niva * level_factor + level_addend) AS level_from,
       level_from AS level_to,
       source_value * factor + addend AS value,
       code, source_value, factor, addend,
       table_name NOT IN (SELECT table_name FROM timed_rows WHERE valid_time IS NULL) AS all_times_valid
FROM (SELECT DISTINCT * FROM timed_rows WHERE valid_time IS NOT NULL)
UNPIVOT (source_value FOR name IN (dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z, xx))
JOIN value_parameters ON code = upper(name)
JOIN source_tables USING (table_name)
LEFT JOIN level_parameters USING (level_code)
WHERE numeric_station AND dataprovider IS NOT NULL AND header_ok
