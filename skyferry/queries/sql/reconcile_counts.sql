-- uses: source_tables, checked_series, sliced_facts
SELECT table_name, valid_year, code, coalesce(in_source, 0) AS source_rows, coalesce(in_store, 0) AS fact_count,
       fact_count - source_rows AS difference, difference = 0 AS ok
FROM (
    SELECT table_name, aar AS valid_year, code, count(*) AS in_source
    FROM forecast_rows
    JOIN source_tables USING (table_name)
    JOIN source_columns USING (table_name)
    JOIN parameter_catalog ON code = column_name
    WHERE checkable AND aar BETWEEN 1995 AND 2012
    GROUP BY ALL
)
FULL JOIN (
    SELECT table_name, first_year AS valid_year, code, count(*) AS in_store
    FROM sliced_facts
    JOIN checked_series ON series = struct_pack(dataprovider, placename, value_parameter, level_parameter, level_from,
        level_to)
    WHERE first_year = last_year
    GROUP BY ALL
) USING (table_name, valid_year, code)
