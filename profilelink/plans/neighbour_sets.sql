WITH RECURSIVE {{restaurant_sets}},
nb AS (SELECT a AS entity, b AS other FROM r_edges UNION SELECT a, a FROM r_edges)
SELECT entity, list_sort(list(DISTINCT other)) AS neighbours, count(DISTINCT other) AS size FROM nb GROUP BY entity
