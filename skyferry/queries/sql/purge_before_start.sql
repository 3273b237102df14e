SELECT dataprovider, namespace, placename, count(*) FILTER (early) AS rows_deleted,
       count(*) FILTER (NOT early) AS rows_kept,
       min(reference_time) FILTER (NOT early) AS first_kept
FROM (
    SELECT *, coalesce(namespace = '1,2,3' AND reference_time <= fromtime::TIMESTAMP, false) AS early
    FROM stored_facts LEFT JOIN station_catalog ON synop = placename
)
GROUP BY ALL
