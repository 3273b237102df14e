SELECT dataprovider, placename, year(valid_from)::INT AS valid_year, value_parameter, level_parameter, level_from,
       count(*) FILTER (valid_from <= closes AND valid_to BETWEEN opens AND closes
                        AND reference_time BETWEEN opens - INTERVAL 300 HOURS AND closes) AS fact_count,
       count(*) - fact_count AS outside_count
FROM (
    SELECT *, make_timestamp(year(valid_from), 1, 1, 0, 0, 0) AS opens,
           make_timestamp(year(valid_from), 12, 31, 23, 0, 0) AS closes
    FROM stored_facts WHERE namespace = '1,2,3'
)
GROUP BY 1, 2, 3, 4, 5, 6
