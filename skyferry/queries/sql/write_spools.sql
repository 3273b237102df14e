WITH headers AS (
    SELECT table_name, list(lower(column_name)) AS names,
           string_agg(if(column_name = 'TT_K', 'TT.K', column_name), ' ' ORDER BY column_no) AS header
    FROM source_columns GROUP BY table_name
)
SELECT table_name, header,
       if(list_contains(names, alias(COLUMNS('^(aar|mnd|dag|tim|prog|niva)$'))),
           COLUMNS('^(aar|mnd|dag|tim|prog|niva)$'), NULL)
           AS '\1',
       if(list_contains(names, alias(COLUMNS('^(..?|tt_k)$'))),
          coalesce(try_cast(COLUMNS('^(..?|tt_k)$')::VARCHAR AS DECIMAL(38, 2))::DOUBLE, COLUMNS('^(..?|tt_k)$')),
          NULL) AS '\1'
FROM forecast_rows JOIN headers USING (table_name)
