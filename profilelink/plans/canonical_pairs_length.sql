WITH RECURSIVE {{restaurant_sets}}
SELECT CASE WHEN length(entity1) < length(entity2) OR (length(entity1) = length(entity2) AND entity1 <= entity2) THEN entity1 ELSE entity2 END AS entity1,
       CASE WHEN length(entity1) < length(entity2) OR (length(entity1) = length(entity2) AND entity1 <= entity2) THEN entity2 ELSE entity1 END AS entity2,
       distance
FROM r_pairs WHERE distance < 0.40
