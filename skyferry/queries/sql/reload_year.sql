-- uses: expected_facts
WITH both_sides AS (
    SELECT *, year(valid_from)::INT AS valid_year,
           bool_or(fresh) OVER (PARTITION BY dataprovider, namespace, placename, value_parameter, level_parameter,
               valid_year)
               AS renewed
    FROM (
        SELECT *, false AS fresh FROM stored_facts
        UNION ALL BY NAME
        SELECT fact_key.*, true AS fresh FROM expected_facts WHERE year(valid_from) = 2001
    )
)
SELECT dataprovider, valid_year, count(*) FILTER (NOT fresh) AS rows_before,
       count(*) FILTER (renewed AND NOT fresh) AS rows_deleted,
       count(*) FILTER (fresh) AS rows_inserted, rows_before - rows_deleted + rows_inserted AS rows_after
FROM both_sides GROUP BY dataprovider, valid_year
