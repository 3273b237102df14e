-- uses: create_load_files, read_load_files
SELECT dataprovider, namespace, placename, date_sub('hour', reference_time, valid_from) AS lead_hours,
       value_parameter, level_parameter, level_from, level_to,
       count(*) FILTER (route = 0) AS stored_before, count(*) FILTER (route = 1) AS from_spools,
       count(*) FILTER (route = 2) AS from_load_files, count(*) AS fact_count
FROM (
    FROM (
        SELECT *, 0 AS route FROM stored_facts
        UNION ALL BY NAME SELECT *, 1 AS route FROM create_load_files
        UNION ALL BY NAME SELECT *, 2 AS route FROM read_load_files
    )
    QUALIFY route = min(route) OVER (PARTITION BY dataprovider, namespace, placename, reference_time, valid_from,
                                                  valid_to, value_parameter, level_parameter, level_from, level_to)
)
GROUP BY ALL
