-- uses: create_load_files
SELECT f.* REPLACE (translate(geom, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS placename)
FROM create_load_files f JOIN station_catalog ON synop = placename
WHERE geom IS NOT NULL
