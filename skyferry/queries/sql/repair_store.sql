-- uses: key_problems, keyed_store, expected_facts
WITH broken AS (SELECT fact_key FROM key_problems WHERE problem != 'extra')
SELECT fact_key.*, value, false AS repaired FROM (FROM keyed_store ANTI JOIN broken USING (fact_key))
UNION ALL
SELECT fact_key.*, value, true FROM (FROM expected_facts SEMI JOIN broken USING (fact_key))
