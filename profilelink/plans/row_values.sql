WITH RECURSIVE {{restaurant_sets}}
SELECT entity, attributes FROM r_prof
