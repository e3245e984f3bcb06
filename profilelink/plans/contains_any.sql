WITH RECURSIVE {{restaurant_sets}},
w AS (SELECT entity, list_filter(regexp_split_to_array(lower(attributes), '[ \t\n\r\f\v]'), lambda x: x <> '') AS words FROM r_prof)
SELECT entity, list_sort(list_distinct(list_filter(words, lambda x: x IN ('kitchen', 'grill', 'bistro')))) AS matched
FROM w WHERE len(list_filter(words, lambda x: x IN ('kitchen', 'grill', 'bistro'))) > 0
