-- uses: staged_facts, keyed_store
SELECT file_path, count(*) AS fact_count,
       count(*) FILTER (len(list_filter(held, lambda v: abs(v - value) <= 1e-6 * abs(value))) > 0) AS same_count,
       count(held) - same_count AS changed_count, fact_count - count(held) AS missing_count
FROM staged_facts
LEFT JOIN (SELECT fact_key, list(value) AS held FROM keyed_store GROUP BY fact_key) USING (fact_key)
GROUP BY file_path
