-- The source rows with their valid and reference times, which are null where the time is invalid.
SELECT *, valid_time - to_hours(prog) AS reference_time
FROM (
    SELECT *, CASE WHEN tim BETWEEN 0 AND 24 AND prog IS NOT NULL THEN valid_date + to_hours(tim) END AS valid_time
    FROM (
        SELECT *, CASE WHEN aar BETWEEN 1 AND 9999 THEN try(make_date(aar, mnd, dag)) END AS valid_date
        FROM forecast_rows
    )
)
