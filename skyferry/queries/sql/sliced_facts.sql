-- Each stored fact once for every range of verified years whose slice holds it.
-- uses: year_ranges
SELECT * FROM stored_facts
JOIN (
    SELECT *, make_timestamp(first_year, 1, 1, 0, 0, 0) AS opens, make_timestamp(last_year, 12, 31, 23, 0, 0) AS closes
    FROM year_ranges
) ON valid_from BETWEEN opens AND closes AND valid_to BETWEEN opens AND closes
     AND reference_time BETWEEN opens - INTERVAL 300 HOURS AND closes
WHERE namespace = '1,2,3'
