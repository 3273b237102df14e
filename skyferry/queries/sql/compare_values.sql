-- uses: select_samples
WITH forecasts AS (
    SELECT table_name, valid_year, code, niva, valid_time, prog,
           coalesce(list(value ORDER BY value NULLS LAST) FILTER (side = 'source'), []) AS in_source,
           coalesce(list(value ORDER BY value NULLS LAST) FILTER (side = 'store'), []) AS in_store
    FROM select_samples GROUP BY ALL
)
SELECT table_name, valid_year, code, niva, sum(len(in_source))::BIGINT AS source_rows,
       sum(len(in_store))::BIGINT AS fact_count,
       sum(len(list_filter(list_zip(in_source, in_store), lambda pair: abs(pair[1] - pair[2]) < 0.01)))::BIGINT
           AS agreeing,
       CASE WHEN source_rows != fact_count THEN 'shape' WHEN agreeing = source_rows THEN 'ok'
           ELSE 'values' END AS verdict,
       if(verdict = 'shape', NULL, 100 * agreeing / source_rows) AS percent_agreeing
FROM forecasts GROUP BY table_name, valid_year, code, niva
