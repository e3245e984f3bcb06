WITH {{kg_ctes}},
iris AS (
    SELECT subject AS iri FROM kg_valid WHERE NOT starts_with(subject, '_:')
    UNION SELECT predicate FROM kg_valid
    UNION SELECT object FROM kg_valid WHERE object_kind = 'iri'
)
SELECT iri, regexp_extract(iri, '([^/]*)/*$', 1) AS local_name FROM iris
