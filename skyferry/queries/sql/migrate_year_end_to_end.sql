-- uses: write_spools, source_tables, timed_rows, value_parameters, level_parameters
SELECT dataprovider, station AS placename, valueparametername AS value_parameter, count(*) AS fact_count,
       min(valid_time) AS first_valid, max(valid_time) AS last_valid, sum(value * factor + addend) AS value_sum
FROM (SELECT DISTINCT *, try(make_date(aar, mnd, dag)) + to_hours(tim) AS valid_time FROM write_spools WHERE aar = 2001)
UNPIVOT (value FOR name IN (dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z, xx))
JOIN value_parameters ON code = replace(upper(name), '_', '.')
JOIN source_tables USING (table_name)
JOIN station_catalog ON synop = station
WHERE numeric_station AND dataprovider IS NOT NULL AND header_ok
  AND table_name NOT IN (SELECT table_name FROM timed_rows WHERE aar = 2001 AND valid_time IS NULL)
  AND valid_time - to_hours(prog) > fromtime::TIMESTAMP
GROUP BY ALL
