SELECT dataprovider, date_trunc('hour', stored_at) AS window_start, count(*) AS fact_count,
       min(valid_from) AS first_valid, max(valid_from) AS last_valid
FROM stored_facts GROUP BY ALL
