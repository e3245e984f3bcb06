WITH RECURSIVE {{kg_identity}},
stated AS (SELECT DISTINCT stated_by, predicate, object, object_kind, lang, datatype FROM kg_grouped WHERE NOT starts_with(stated_by, '_:')),
one_value AS (
    SELECT predicate, lang FROM (SELECT predicate, lang, stated_by, count(*) AS n FROM stated GROUP BY ALL)
    GROUP BY ALL HAVING 100 * count(*) FILTER (n > 1) <= count(*)
),
stated_values AS (
    SELECT group_id, predicate, lang, object, object_kind, datatype, list_sort(list(stated_by)) AS subjects
    FROM stated JOIN kg_groups ON iri = stated_by GROUP BY ALL
)
SELECT v.* FROM stated_values v JOIN one_value o ON o.predicate = v.predicate AND o.lang IS NOT DISTINCT FROM v.lang
QUALIFY count(*) OVER (PARTITION BY group_id, v.predicate, v.lang) > 1
