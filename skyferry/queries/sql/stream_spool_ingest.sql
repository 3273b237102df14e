-- However the spools arrive, the store ends up with the facts of a conversion of them all.
-- uses: create_load_files
SELECT * FROM create_load_files
