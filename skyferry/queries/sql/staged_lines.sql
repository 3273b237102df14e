-- The lines of the spools and load files that lie in a model's folder and are named after it.
SELECT kind, file_path, line_no, line, modified_at, tablemodelname,
       split_part(file_path, '/', 2) AS batch, split_part(split_part(file_path, '/', -1), '.', 1) AS table_name
FROM (
    SELECT *, 'spool' AS kind, '.out' AS ending FROM spool_lines
    UNION ALL
    SELECT *, 'load', '.load' FROM load_lines
)
JOIN provider_catalog ON tablemodelname = split_part(file_path, '/', -2)
WHERE starts_with(split_part(file_path, '/', -1), tablemodelname || '_') AND ends_with(file_path, ending)
