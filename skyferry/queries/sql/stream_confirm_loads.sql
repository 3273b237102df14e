-- uses: staged_facts, keyed_store
SELECT file_path, count(*) AS fact_count, count(*) FILTER (confirmed) AS confirmed_count, bool_and(confirmed) AS ok
FROM (
    SELECT file_path, line_no, coalesce(bool_or(stored_at BETWEEN modified_at AND modified_at + INTERVAL 14 DAYS),
               false) AS confirmed
    FROM staged_facts LEFT JOIN (SELECT DISTINCT fact_key, stored_at FROM keyed_store) USING (fact_key)
    GROUP BY ALL
)
GROUP BY file_path
