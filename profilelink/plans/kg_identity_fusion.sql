WITH RECURSIVE {{kg_identity}}
SELECT subject, predicate, object, object_kind, lang, datatype, count(DISTINCT stated_by) AS n_subjects
FROM kg_grouped GROUP BY ALL
