WITH RECURSIVE reachable AS (
    SELECT DISTINCT place_id, place_id AS other FROM store_places
    UNION
    SELECT r.place_id, b.place_id
    FROM reachable r JOIN store_places a ON a.place_id = r.other JOIN store_places b USING (placename, namespace)
), members AS (
    SELECT place_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY place_id
), facts AS (
    SELECT group_id, count(*) AS facts
    FROM (SELECT DISTINCT group_id, placename, namespace FROM members JOIN store_places USING (place_id))
    JOIN stored_facts USING (placename, namespace)
    GROUP BY group_id
)
SELECT members.*, coalesce(facts, 0) AS fact_count FROM members LEFT JOIN facts USING (group_id)
