-- The draft's parameter and level entries that have no problem.
-- uses: read_parameter_files, validate_catalog_files
FROM read_parameter_files ANTI JOIN validate_catalog_files USING (file_name, line_no)
