-- uses: read_station_file
WITH edits AS (
    SELECT * EXCLUDE (line_no) FROM read_station_file WHERE synop IS NOT NULL AND fromtime IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY synop)
), changes AS (
    SELECT * FROM edits EXCEPT SELECT synop, fromtime, lat, lon, geom FROM station_catalog
)
SELECT *, if(synop IN (SELECT synop FROM station_catalog), 'updated', 'inserted') AS outcome FROM changes
UNION ALL
SELECT synop, fromtime, lat, lon, geom, 'unchanged' FROM station_catalog ANTI JOIN changes USING (synop)
