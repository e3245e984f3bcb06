WITH RECURSIVE {{restaurant_sets}},
sizes AS (SELECT cluster_id, count(*) AS size FROM r_comp GROUP BY cluster_id)
SELECT (SELECT count(*) FROM r_capped) AS n_entities, (SELECT count(*) FROM r_links) AS n_links,
       count(*) AS n_clusters, count(*) FILTER (WHERE size = 1) AS n_singletons,
       max(size) AS max_size, count(*) FILTER (WHERE size >= 2) AS n_multi
FROM sizes
