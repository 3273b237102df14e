WITH merged_keys AS (
    SELECT lower(geom) AS geom, f.* EXCLUDE (placename, value, stored_at), count(*) AS facts,
           count(DISTINCT placename) AS stations
    FROM stored_facts f JOIN station_catalog ON synop = placename GROUP BY ALL
)
SELECT geom, station_count, first_synop, coalesce(sum(facts), 0)::BIGINT AS fact_count,
       count(*) FILTER (stations > 1) AS colliding_keys
FROM (SELECT lower(geom) AS geom, count(*) AS station_count, min(synop) AS first_synop FROM station_catalog
    GROUP BY ALL)
LEFT JOIN merged_keys USING (geom)
WHERE geom IS NOT NULL AND station_count > 1
GROUP BY ALL
