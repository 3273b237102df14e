-- uses: backfill_station_changes, keyed_store
WITH changes AS (
    SELECT direction, value, struct_pack(dataprovider, namespace, placename, reference_time, valid_from, valid_to,
                                         value_parameter, level_parameter, level_from, level_to) AS fact_key
    FROM backfill_station_changes
)
SELECT fact_key.*, value, false AS backfilled FROM (FROM keyed_store ANTI JOIN changes USING (fact_key))
UNION ALL
SELECT fact_key.*, value, true FROM changes WHERE direction = 'add'
