-- uses: source_tables, discover_tables
SELECT table_name,
       CASE WHEN NOT numeric_station THEN 'non_numeric_station'
            WHEN station NOT IN (SELECT synop FROM station_catalog) THEN 'station_not_listed'
            ELSE 'extracted' END AS status,
       (SELECT count(*) FROM forecast_rows r JOIN station_catalog ON synop = t.station
        WHERE r.table_name = t.table_name AND aar = 2001 AND numeric_station) AS rows_written
FROM source_tables t
WHERE table_name IN (SELECT table_name FROM discover_tables)
