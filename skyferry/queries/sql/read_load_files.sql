-- uses: staged_facts
SELECT file_path, line_no, fact_key.*, value FROM staged_facts
