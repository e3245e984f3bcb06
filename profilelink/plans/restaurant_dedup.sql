WITH RECURSIVE {{restaurant_sets}}
SELECT entity AS id, cluster_id FROM r_comp
