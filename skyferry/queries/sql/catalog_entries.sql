-- The entries of the catalog files: their fields as text, null where empty or NA, and as numbers.
WITH content AS (
    SELECT file_name, line_no, string_split(split_part(line, '#', 1), ',') AS raw
    FROM catalog_lines WHERE regexp_matches(line, '^[ \t]*[^ \t#]')
)
SELECT file_name, line_no, len(raw) = first(len(raw)) OVER in_file AS complete,
       list_transform(raw, lambda field:
           nullif(nullif(if(file_name = 'stations.txt', trim(field, ' ' || chr(9)), field), ''), 'NA')) AS fields,
       list_transform(fields, lambda field: if(
           regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(field AS DOUBLE)),
           try_cast(field AS DOUBLE), NULL)) AS numbers
FROM content
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY row_number() OVER in_file > 1
