WITH {{kg_ctes}},
v AS (SELECT s, regexp_replace(replace(p, ',', ' '), ' $', '') AS v FROM kg_clean)
SELECT s AS entity, string_agg(v, ' ' ORDER BY v) AS attributes FROM v GROUP BY s
