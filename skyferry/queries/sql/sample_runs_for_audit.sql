SELECT *, count(*) OVER (PARTITION BY dataprovider, run_year) AS stratum_runs
FROM (
    SELECT dataprovider, placename, reference_time, year(reference_time)::INT AS run_year, count(*) AS fact_count
    FROM stored_facts WHERE namespace = '1,2,3' GROUP BY ALL
)
QUALIFY row_number() OVER (
    PARTITION BY dataprovider, run_year
    ORDER BY sha256(placename || '|' || strftime(reference_time, '%Y-%m-%dT%H:%M:%S')), reference_time
) <= 5
