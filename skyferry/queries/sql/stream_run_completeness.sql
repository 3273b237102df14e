-- uses: timed_rows
SELECT *, slot_count = max(slot_count) OVER (PARTITION BY table_name) AS complete
FROM (
    SELECT table_name, reference_time, count(*) AS row_count, count(DISTINCT [prog, niva]) AS slot_count,
           max(prog) AS max_lead
    FROM timed_rows WHERE valid_time IS NOT NULL GROUP BY ALL
)
