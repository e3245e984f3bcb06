WITH {{kg_ctes}},
types AS (SELECT DISTINCT subject AS node, object AS type FROM kg_distinct WHERE predicate LIKE '%#type' AND object_kind = 'iri'),
subjects AS (SELECT node, type FROM (SELECT DISTINCT subject AS node FROM kg_distinct) LEFT JOIN types USING (node)),
sizes AS (SELECT type, count(*) AS n_subjects FROM subjects GROUP BY type),
used AS (
    SELECT s.type, f.predicate, f.subject, count(*) AS n FROM kg_distinct f JOIN subjects s ON s.node = f.subject GROUP BY ALL
),
objects AS (
    SELECT s.type, f.predicate, list_sort(list(DISTINCT t.type) FILTER (t.type IS NOT NULL)) AS object_types,
           list_sort(list(DISTINCT f.datatype) FILTER (f.datatype IS NOT NULL)) AS datatypes,
           list_sort(list(DISTINCT f.lang) FILTER (f.lang IS NOT NULL)) AS languages
    FROM kg_distinct f JOIN subjects s ON s.node = f.subject LEFT JOIN types t ON t.node = f.object AND f.object_kind <> 'literal' GROUP BY ALL
)
SELECT u.type, u.predicate, any_value(z.n_subjects) AS n_subjects, count(*) AS n_using, max(u.n) AS max_values,
       coalesce(any_value(o.object_types), []) AS object_types, coalesce(any_value(o.datatypes), []) AS datatypes, coalesce(any_value(o.languages), []) AS languages
FROM used u JOIN sizes z ON z.type IS NOT DISTINCT FROM u.type JOIN objects o ON o.type IS NOT DISTINCT FROM u.type AND o.predicate = u.predicate
GROUP BY u.type, u.predicate
