-- uses: screen_tables, timed_rows, expected_facts
WITH cells AS (
    SELECT table_name, reference_time, copy
    FROM (SELECT *, row_number() OVER (PARTITION BY timed_rows) AS copy FROM timed_rows)
    UNPIVOT (source_value FOR name IN (dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z, xx))
    WHERE upper(name) IN (SELECT code FROM parameter_catalog)
)
SELECT t.table_name,
       count(copy) AS cell_count,
       count(copy) FILTER (status != 'accepted') AS rejected_cells,
       count(copy) FILTER (status = 'accepted' AND copy > 1) AS repeated_cells,
       count(copy) FILTER (status = 'accepted' AND copy = 1 AND (fromtime IS NULL OR reference_time <= fromtime))
           AS early_cells,
       (SELECT count(*) FROM expected_facts e WHERE e.table_name = t.table_name) AS fact_count
FROM screen_tables t
LEFT JOIN cells USING (table_name)
LEFT JOIN station_catalog ON synop = station
WHERE row_count > 0
GROUP BY t.table_name
