-- uses: expected_facts
SELECT table_name, fact_key.*, value FROM expected_facts
