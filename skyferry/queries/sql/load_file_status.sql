-- Whether each staged load file can be loaded, with its header's fields.
-- uses: parsed_load_lines
SELECT file_path, max(fields) FILTER (is_header) AS header,
       CASE WHEN header IS NULL THEN 'no_header' WHEN bool_or(malformed) THEN 'malformed_line'
           ELSE 'loaded' END AS status
FROM parsed_load_lines GROUP BY file_path
