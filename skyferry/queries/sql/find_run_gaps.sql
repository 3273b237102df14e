WITH steps AS (
    SELECT dataprovider, placename,
           lag(reference_time) OVER (PARTITION BY dataprovider, placename ORDER BY reference_time) AS last_run,
           reference_time AS next_run, date_sub('hour', last_run, next_run) AS step
    FROM (SELECT DISTINCT dataprovider, placename, reference_time FROM stored_facts WHERE namespace = '1,2,3')
), cadences AS (
    SELECT dataprovider, step AS cadence_hours FROM steps WHERE step > 0 GROUP BY dataprovider, step
    QUALIFY row_number() OVER (PARTITION BY dataprovider ORDER BY count(*) DESC, step) = 1
)
SELECT dataprovider, placename, last_run, next_run, cadence_hours,
       ceil(step / cadence_hours)::BIGINT - 1 AS missing_runs
FROM steps JOIN cadences USING (dataprovider) WHERE step > cadence_hours
