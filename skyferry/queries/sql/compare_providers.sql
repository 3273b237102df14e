-- uses: compact_store
WITH forecasts AS (
    SELECT *, struct_pack(placename, reference_time, valid_from, valid_to, value_parameter, level_parameter,
               level_from, level_to)
                  AS forecast
    FROM compact_store WHERE namespace = '1,2,3'
)
SELECT a.dataprovider AS provider_a, b.dataprovider AS provider_b, a.placename, a.value_parameter,
       count(*) AS pair_count,
       avg(a.value) AS mean_a, avg(b.value) AS mean_b, avg(abs(a.value - b.value)) AS mean_abs_difference
FROM forecasts a JOIN forecasts b ON a.forecast = b.forecast AND a.dataprovider < b.dataprovider
GROUP BY ALL
