-- uses: newest_staged_facts, keyed_store
SELECT fact_key.*, value, 'kept' AS outcome FROM (FROM keyed_store ANTI JOIN newest_staged_facts USING (fact_key))
UNION ALL
SELECT fact_key.*, value, 'replaced' FROM (FROM newest_staged_facts SEMI JOIN keyed_store USING (fact_key))
UNION ALL
SELECT fact_key.*, value, 'inserted' FROM (FROM newest_staged_facts ANTI JOIN keyed_store USING (fact_key))
