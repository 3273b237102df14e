-- The staged fact that wins for each key.
-- uses: staged_facts
SELECT * FROM staged_facts
QUALIFY row_number() OVER (PARTITION BY fact_key ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
