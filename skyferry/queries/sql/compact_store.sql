SELECT * EXCLUDE (value, stored_at), first(value ORDER BY stored_at DESC, value DESC) AS value,
       max(stored_at) AS stored_at,
       count(*) AS row_count, count(DISTINCT value) AS distinct_values
FROM stored_facts GROUP BY ALL
