SELECT placename, count(*) AS registrations, count(DISTINCT place_id) AS place_ids,
       (SELECT count(*) FROM stored_facts f WHERE f.placename = p.placename) AS fact_count
FROM store_places p GROUP BY placename HAVING registrations > 1
