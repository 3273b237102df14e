-- Where the store should hold each catalogued column of a checkable table, at each of the table's levels.
-- uses: source_tables, value_parameters, level_parameters, distinct_levels
SELECT table_name, code, niva, factor, addend, level_name IS NOT NULL AS upper_air,
       {dataprovider: dataprovider, placename: station, value_parameter: valueparametername,
        level_parameter: if(upper_air, level_name, groundlevelparametername),
        level_from: if(upper_air, level_value, groundlevel), level_to: if(upper_air, level_value, groundlevel)}
            AS series
FROM source_tables
JOIN source_columns USING (table_name)
JOIN value_parameters ON code = column_name
LEFT JOIN level_parameters USING (level_code)
LEFT JOIN distinct_levels USING (table_name)
WHERE checkable AND (NOT upper_air OR niva IS NOT NULL)
