WITH {{kg_ctes}},
v AS (SELECT s, regexp_replace(replace(p || ' ' || o, ',', ' '), ' $', '') AS v FROM kg_clean)
SELECT s AS entity, s || ' ' || string_agg(v, ' ' ORDER BY v) AS attributes FROM v GROUP BY s
