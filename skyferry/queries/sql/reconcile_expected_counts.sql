-- uses: expected_facts, migrated_store
SELECT dataprovider, placename, year(valid_from)::INT AS valid_year, value_parameter, level_parameter, level_from,
       count(*) FILTER (is_expected) AS expected_count, count(*) FILTER (NOT is_expected) AS fact_count,
       fact_count - expected_count AS difference, difference = 0 AS ok
FROM (SELECT fact_key.*, true AS is_expected FROM expected_facts UNION ALL SELECT fact_key.*, false FROM migrated_store)
GROUP BY 1, 2, 3, 4, 5, 6
