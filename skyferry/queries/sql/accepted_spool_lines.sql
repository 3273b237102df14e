-- The data lines of the accepted spools, with the level of upper-air files.
-- uses: parsed_spool_lines, screen_spools, level_parameters
SELECT * FROM parsed_spool_lines LEFT JOIN level_parameters ON level_code = names[6]
WHERE is_data AND file_path IN (SELECT file_path FROM screen_spools WHERE status = 'accepted')
