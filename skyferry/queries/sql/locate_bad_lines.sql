-- uses: parsed_spool_lines, parsed_load_lines
SELECT * FROM (
    SELECT file_path, line_no,
           CASE WHEN bad_header THEN 'bad_header'
                WHEN malformed THEN 'malformed_row'
                WHEN is_data AND starts_rightly AND valid_time IS NULL THEN 'invalid_time' END AS reason,
           line
    FROM parsed_spool_lines WHERE names IS NOT NULL
    UNION ALL
    SELECT file_path, line_no, CASE WHEN line_no = 1 AND NOT is_header THEN 'bad_header'
               WHEN malformed THEN 'malformed_line' END, line
    FROM parsed_load_lines
)
WHERE reason IS NOT NULL
