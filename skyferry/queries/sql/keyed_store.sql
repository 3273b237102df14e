-- The stored facts with their key as one value, in which null equals null.
SELECT *, struct_pack(dataprovider, namespace, placename, reference_time, valid_from, valid_to,
                      value_parameter, level_parameter, level_from, level_to) AS fact_key
FROM stored_facts
