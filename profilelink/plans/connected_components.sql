WITH RECURSIVE {{restaurant_sets}}
SELECT entity, cluster_id FROM r_comp
