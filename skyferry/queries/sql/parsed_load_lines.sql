-- Every line of a staged load file with its fields, read as numbers and as times, and what is wrong with it.
-- uses: staged_lines
SELECT file_path, line_no, line, modified_at, string_split(line, chr(9)) AS fields,
       list_transform(fields, lambda field: if(
           regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(field AS DOUBLE)),
           try_cast(field AS DOUBLE), NULL)) AS numbers,
       list_transform(fields[3:5], lambda field: if(
           regexp_full_match(field, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\+00') AND field >= '0001',
           try_strptime(field[:19], '%Y-%m-%dT%H:%M:%S'), NULL)) AS times,
       line_no = 1 AND regexp_full_match(line, '([^\t]+\t){2}') AS is_header,
       line_no > 1 AND line != '' AS in_body,
       in_body AND NOT (regexp_full_match(line, '([^\t]+\t){9}') AND numbers[1] IS NOT NULL AND list_count(times) = 3
                        AND (fields[8] = 'NA' OR numbers[8] IS NOT NULL)
                        AND (fields[9] = 'NA' OR numbers[9] IS NOT NULL)) AS malformed
FROM staged_lines WHERE kind = 'load'
