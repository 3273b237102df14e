-- What estimate_mismatch_rate estimates, from all facts.
-- uses: expected_facts, keyed_store
SELECT dataprovider, count(*) AS expected_count,
       avg(coalesce(list_min(list_transform(found, lambda v: abs((v - addend) / factor - source_value))) >= 0.01,
           true)::INT)
           AS mismatch_rate
FROM expected_facts LEFT JOIN (SELECT fact_key, list(DISTINCT value) AS found FROM keyed_store GROUP BY ALL)
    USING (fact_key)
GROUP BY dataprovider
