-- uses: expected_facts, keyed_store
SELECT table_name, code, count(*) AS pair_count,
       regr_slope(s.value, source_value) AS unit_scale, regr_intercept(s.value, source_value) AS unit_offset,
       factor AS catalog_scale, addend AS catalog_offset
FROM (SELECT * FROM expected_facts QUALIFY count(*) OVER (PARTITION BY fact_key) = 1)
JOIN (SELECT * FROM keyed_store QUALIFY count(*) OVER (PARTITION BY fact_key) = 1) s USING (fact_key)
GROUP BY ALL
HAVING count(DISTINCT source_value) >= 5
