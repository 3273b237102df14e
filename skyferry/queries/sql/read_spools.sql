-- uses: parsed_spool_lines
SELECT file_path, line_no, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name,
       unnest(numbers) AS value
FROM parsed_spool_lines WHERE is_data AND len(tokens) = len(names)
