-- uses: expected_facts, keyed_store
SELECT fact_key.*, value, false AS added FROM keyed_store
UNION ALL
SELECT fact_key.*, value, true FROM (FROM expected_facts ANTI JOIN keyed_store USING (fact_key))
