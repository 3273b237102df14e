-- uses: source_tables, year_ranges
SELECT t.table_name, first_year, last_year, count(aar) AS source_rows
FROM (SELECT table_name, unnest((SELECT list(year_ranges) FROM year_ranges), recursive := true) FROM source_tables) t
LEFT JOIN forecast_rows r ON r.table_name = t.table_name AND aar BETWEEN first_year AND last_year
GROUP BY ALL
HAVING first_year < last_year OR source_rows > 0
