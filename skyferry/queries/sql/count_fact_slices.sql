WITH reads AS (
    SELECT *, try(make_timestamp(first_year, 1, 1, 0, 0, 0)) AS opens,
           try(make_timestamp(last_year, 12, 31, 23, 0, 0)) AS closes
    FROM slice_requests WHERE first_year BETWEEN 1 AND last_year AND last_year <= 9999
)
SELECT request_id, coalesce(facts, 0) AS fact_count, min_value, max_value
FROM slice_requests
LEFT JOIN (
    SELECT request_id, count(*) AS facts, min(value) AS min_value, max(value) AS max_value
    FROM reads r JOIN stored_facts f USING (dataprovider, placename)
    WHERE namespace = '1,2,3' AND valid_from BETWEEN opens AND closes AND valid_to BETWEEN opens AND closes
      AND reference_time BETWEEN opens - INTERVAL 300 HOURS AND closes
      AND (r.value_parameter IS NULL OR r.value_parameter = f.value_parameter)
      AND (r.level_parameter IS NULL OR r.level_parameter = f.level_parameter)
      AND (level_value IS NULL OR (level_value = level_from AND level_value = level_to))
    GROUP BY request_id
) USING (request_id)
