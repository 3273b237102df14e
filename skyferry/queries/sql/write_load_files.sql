SELECT dataprovider, namespace, placename, dataprovider || chr(9) || namespace || chr(9) AS header,
       count(*) + 1 AS line_count, strftime(min(valid_from), '%Y-%m-%dT%H:%M:%S+00') AS first_valid_text,
       count(*) - count(level_from) AS na_levels, sum(value) AS value_sum
FROM stored_facts
WHERE list_bool_and(list_transform([dataprovider, namespace, placename, value_parameter, level_parameter],
                                   lambda text: regexp_full_match(text, '[^\t\r\n]+')))
GROUP BY dataprovider, namespace, placename
