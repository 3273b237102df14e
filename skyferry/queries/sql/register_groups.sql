-- uses: facts_in_new_groups
SELECT fact_group.*, count(*) AS fact_count FROM facts_in_new_groups GROUP BY ALL
