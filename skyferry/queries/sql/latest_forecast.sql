SELECT dataprovider, placename, valid_from, valid_to, value_parameter, level_parameter, level_from, level_to,
       max(reference_time) AS reference_time,
       first(value ORDER BY reference_time DESC, stored_at DESC, value DESC) AS value,
       count(DISTINCT reference_time) AS run_count
FROM stored_facts WHERE namespace = '1,2,3' GROUP BY ALL
