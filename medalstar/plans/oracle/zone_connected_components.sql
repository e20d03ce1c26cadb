-- Each zone of the fact's trip graph with the smallest zone id reachable from it in either direction.
WITH RECURSIVE links AS (
    SELECT pickup_location_id AS a, dropoff_location_id AS b FROM {{fact_trips}}
    UNION SELECT dropoff_location_id, pickup_location_id FROM {{fact_trips}}
), reach(id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT l.b, r.other FROM reach r JOIN links l ON l.a = r.id
)
SELECT id AS locationid, MIN(other) AS component_id FROM reach GROUP BY id
