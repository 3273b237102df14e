-- uses: catalog_entries
SELECT line_no, nullif(regexp_extract(fields[1], '^0*([0-9]+)$', 1), '') AS synop,
       if(regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') AND fields[2] >= '0001', try_cast(fields[2] AS DATE), NULL)
           AS fromtime,
       numbers[3] AS lat, numbers[4] AS lon, fields[5] AS geom
FROM catalog_entries WHERE file_name = 'stations.txt'
