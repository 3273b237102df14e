-- The facts of the good load files, with their key as one value.
-- uses: parsed_load_lines, load_file_status
SELECT file_path, line_no, modified_at, numbers[1] AS value,
       {dataprovider: header[1], namespace: header[2], placename: fields[2],
        reference_time: times[1], valid_from: times[2], valid_to: times[3], value_parameter: fields[6],
        level_parameter: nullif(fields[7], 'NA'), level_from: numbers[8], level_to: numbers[9]} AS fact_key
FROM parsed_load_lines JOIN load_file_status USING (file_path)
WHERE status = 'loaded' AND in_body
