-- uses: load_file_status, staged_facts, keyed_store, facts_in_new_groups
SELECT file_path, status,
       (SELECT count(*) FROM staged_facts f WHERE f.file_path = s.file_path) AS fact_count,
       (SELECT count(*) FROM staged_facts f ANTI JOIN keyed_store USING (fact_key) WHERE f.file_path = s.file_path)
           AS added_count,
       (SELECT count(DISTINCT fact_group) FROM facts_in_new_groups f WHERE f.file_path = s.file_path) AS new_groups
FROM load_file_status s
