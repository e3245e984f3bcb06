WITH RECURSIVE {{restaurant_sets}}
SELECT entity1, entity2, distance FROM r_links
