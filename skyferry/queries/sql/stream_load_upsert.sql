-- uses: newest_staged_facts
SELECT fact_key.*, value, file_path, modified_at FROM newest_staged_facts
