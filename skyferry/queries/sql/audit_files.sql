-- uses: staged_lines, sliced_facts
WITH tables AS (
    SELECT table_name,
           count(DISTINCT file_path) FILTER (kind = 'spool') AS spool_files,
           count(line) FILTER (kind = 'spool') AS spool_line_count,
           count(DISTINCT file_path) FILTER (kind = 'load') AS load_files,
           count(line) FILTER (kind = 'load') AS load_line_count
    FROM staged_lines GROUP BY table_name HAVING spool_files > 0
)
SELECT tables.*,
       if(p.dataprovider IS NOT NULL AND regexp_matches(table_name, '_[0-9]+$'), coalesce(facts, 0), NULL)
           AS fact_count,
       coalesce(load_files > 0 AND load_line_count - fact_count = load_files, false) AS ok,
       fromtime
FROM tables
LEFT JOIN provider_catalog p ON tablemodelname = regexp_extract(table_name, '^(.*)_', 1)
LEFT JOIN station_catalog ON synop = regexp_extract(table_name, '[^_]*$')
LEFT JOIN (SELECT dataprovider, placename, count(*) AS facts FROM sliced_facts WHERE first_year < last_year
    GROUP BY ALL) s
    ON s.dataprovider = p.dataprovider AND placename = regexp_extract(table_name, '[^_]*$')
