-- uses: select_samples, compare_values
SELECT s.table_name, s.valid_year, s.code, s.niva, side,
       row_number() OVER (PARTITION BY s.table_name, s.valid_year, s.code, s.niva, side
                          ORDER BY valid_time, prog, value NULLS LAST) AS row_no,
       valid_time, prog, value
FROM select_samples s
JOIN compare_values c
    ON s.table_name = c.table_name AND s.valid_year = c.valid_year AND s.code = c.code
        AND s.niva IS NOT DISTINCT FROM c.niva
QUALIFY row_no <= 6 OR verdict != 'ok'
