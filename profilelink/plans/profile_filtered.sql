WITH {{kg_ctes}},
v AS (
    SELECT s, regexp_replace(replace(
        CASE WHEN p IN ('22-rdf-syntax-ns#type', 'rdf-schema#subClassOf', 'rdf-schema#label', 'prov#wasDerivedFrom',
                        'owl#disjointWith', 'rdf-schema#domain', 'rdf-schema#range', 'rdf-schema#subPropertyOf',
                        'owl#equivalentClass') THEN o ELSE p || ' ' || o END, ',', ' '), ' $', '') AS v
    FROM kg_clean
)
SELECT s AS entity, string_agg(v, ' ' ORDER BY v) AS attributes FROM v GROUP BY s
