WITH RECURSIVE {{restaurant_sets}},
nb AS (SELECT a AS entity, b AS other FROM r_edges UNION SELECT entity, entity FROM r_capped),
lists AS (SELECT entity, list_sort(list(DISTINCT other)) AS members FROM nb GROUP BY entity)
SELECT DISTINCT members, len(members) AS size FROM lists
