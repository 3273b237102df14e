-- Every source table with what its name and its columns tell.
SELECT named.*, dataprovider,
       regexp_full_match(station, '[0-9]+') AS numeric_station,
       in_dictionary AND regexp_full_match(station, '[0-9]+') AND dataprovider IS NOT NULL AS checkable
FROM (
    SELECT table_name,
           regexp_extract(table_name, '^(.*)_', 1) AS model,
           regexp_extract(table_name, '[^_]*$') AS station,
           count(column_no) > 0 AS in_dictionary,
           coalesce(list(column_name ORDER BY column_no) FILTER (column_no <= 5) = ['AAR', 'MND', 'DAG', 'TIM',
               'PROG'], false)
               AS header_ok,
           max(column_name) FILTER (column_no = 6) AS level_code
    FROM (SELECT table_name FROM source_columns UNION SELECT table_name FROM forecast_rows)
    LEFT JOIN source_columns USING (table_name)
    GROUP BY table_name
) named
LEFT JOIN provider_catalog ON tablemodelname = model
