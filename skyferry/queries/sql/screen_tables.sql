-- uses: source_tables, timed_rows
SELECT table_name, model, station, dataprovider,
       CASE WHEN NOT numeric_station THEN 'non_numeric_station'
            WHEN station NOT IN (SELECT synop FROM station_catalog) THEN 'station_not_listed'
            WHEN dataprovider IS NULL THEN 'unknown_model'
            WHEN all_rows IS NULL THEN 'no_rows'
            WHEN NOT header_ok THEN 'bad_header'
            WHEN valid_rows < all_rows THEN 'invalid_time'
            ELSE 'accepted' END AS status,
       coalesce(all_rows, 0) AS row_count
FROM source_tables
LEFT JOIN (SELECT table_name, count(*) AS all_rows, count(valid_time) AS valid_rows FROM timed_rows GROUP BY ALL)
    USING (table_name)
