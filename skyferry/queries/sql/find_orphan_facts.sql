SELECT dataprovider, namespace, placename, problem, count(*) AS fact_count
FROM (
    SELECT *, 'unknown_provider' AS problem FROM stored_facts ANTI JOIN provider_catalog USING (dataprovider)
    UNION ALL
    SELECT *, 'unknown_parameter' FROM stored_facts ANTI JOIN parameter_catalog ON valueparametername = value_parameter
    UNION ALL
    SELECT *, 'unlisted_place' FROM stored_facts
    ANTI JOIN (SELECT unnest([synop, lower(geom)]) AS placename FROM station_catalog) USING (placename)
    UNION ALL
    SELECT *, 'unregistered_place' FROM stored_facts ANTI JOIN store_places USING (placename, namespace)
)
GROUP BY ALL
