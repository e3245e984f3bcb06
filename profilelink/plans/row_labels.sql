WITH RECURSIVE {{restaurant_sets}}
SELECT row_number() OVER (ORDER BY entity) AS label, entity, cluster_id FROM r_comp
