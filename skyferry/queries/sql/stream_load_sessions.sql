WITH instants AS (
    SELECT dataprovider, namespace, placename, stored_at, count(*) AS facts,
           stored_at > lag(stored_at) OVER (PARTITION BY dataprovider, namespace, placename ORDER BY stored_at)
                       + INTERVAL 30 MINUTES AS after_pause
    FROM stored_facts GROUP BY dataprovider, namespace, placename, stored_at
)
SELECT dataprovider, namespace, placename, min(stored_at) AS session_start, max(stored_at) AS session_end,
       sum(facts)::BIGINT AS fact_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY dataprovider, namespace, placename ORDER BY stored_at)
               AS pauses
    FROM instants
)
GROUP BY dataprovider, namespace, placename, pauses
