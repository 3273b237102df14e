-- uses: source_tables, count_source_rows, sliced_facts
SELECT table_name, first_year, last_year, source_rows, coalesce(facts, 0) AS fact_count,
       fact_count > 0 OR source_rows = 0 AS ok
FROM count_source_rows
JOIN source_tables USING (table_name)
LEFT JOIN (
    SELECT dataprovider, placename AS station, first_year, last_year, count(*) AS facts FROM sliced_facts GROUP BY ALL
) USING (dataprovider, station, first_year, last_year)
WHERE checkable
QUALIFY first_year < last_year OR bool_or(ok AND first_year < last_year) OVER (PARTITION BY table_name)
