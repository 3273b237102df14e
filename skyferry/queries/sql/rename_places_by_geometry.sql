SELECT *, min(old_placename) OVER fact_key != max(old_placename) OVER fact_key AS clash
FROM (
    SELECT f.* REPLACE (
               coalesce(translate(geom, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), f.placename)
                   AS placename),
           f.placename AS old_placename
    FROM stored_facts f LEFT JOIN station_catalog ON synop = f.placename
)
WINDOW fact_key AS (PARTITION BY dataprovider, namespace, placename, reference_time, valid_from, valid_to,
                                 value_parameter, level_parameter, level_from, level_to)
