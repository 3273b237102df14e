-- uses: staged_lines
SELECT batch, table_name,
       max(modified_at) FILTER (kind = 'spool') AS spool_time,
       max(modified_at) FILTER (kind = 'load') AS load_time,
       CASE WHEN load_time IS NULL THEN 'unconverted'
            WHEN spool_time IS NULL THEN 'no_spool'
            WHEN load_time < spool_time THEN 'stale'
            ELSE 'current' END AS status
FROM staged_lines GROUP BY batch, table_name
