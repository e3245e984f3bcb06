{{kg_ctes}},
kg_same AS (
    SELECT DISTINCT subject AS a, object AS b FROM kg_valid
    WHERE predicate LIKE '%#sameAs' AND object_kind = 'iri' AND NOT starts_with(subject, '_:') AND subject <> object
),
kg_same_both AS (SELECT a, b FROM kg_same UNION SELECT b, a FROM kg_same),
kg_reach(iri, other) AS (
    SELECT a, a FROM kg_same_both
    UNION
    SELECT e.b, r.other FROM kg_reach r JOIN kg_same_both e ON e.a = r.iri
),
kg_groups AS (SELECT iri, min(other) AS group_id FROM kg_reach GROUP BY iri),
kg_grouped AS (
    SELECT f.subject AS stated_by, coalesce(gs.group_id, f.subject) AS subject, f.predicate,
           CASE WHEN f.object_kind = 'iri' THEN coalesce(go.group_id, f.object) ELSE f.object END AS object, f.object_kind, f.lang, f.datatype
    FROM kg_distinct f LEFT JOIN kg_groups gs ON gs.iri = f.subject LEFT JOIN kg_groups go ON go.iri = f.object AND f.object_kind = 'iri'
    WHERE f.predicate NOT LIKE '%#sameAs'
)
