-- uses: key_problems
SELECT fact_key.*, problem, expected_count, fact_count FROM key_problems WHERE problem IS NOT NULL
