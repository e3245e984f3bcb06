WITH RECURSIVE {{restaurant_sets}}
SELECT cluster_id, list_sort(list(entity)) AS members, count(*) AS size FROM r_comp GROUP BY cluster_id
