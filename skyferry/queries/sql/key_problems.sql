-- Every fact key of either side, with what is wrong with it, if anything.
-- uses: expected_facts, migrated_store
SELECT fact_key, coalesce(len(expected), 0) AS expected_count, coalesce(len(found), 0) AS fact_count,
       CASE WHEN fact_count = 0 THEN 'missing'
            WHEN expected_count = 0 THEN 'extra'
            WHEN fact_count != expected_count THEN 'count'
            WHEN list_max(list_transform(list_zip(expected, found), lambda pair:
                     abs((pair[2] - pair[1].addend) / pair[1].factor - pair[1].source_value))) >= 0.01 THEN 'value' END
                         AS problem
FROM (SELECT fact_key, list(struct_pack(source_value, factor, addend) ORDER BY value) AS expected FROM expected_facts
    GROUP BY ALL)
FULL JOIN (SELECT fact_key, list(value ORDER BY value) AS found FROM migrated_store GROUP BY ALL) USING (fact_key)
