WITH {{kg_ctes}},
v0 AS (SELECT s, string_split(regexp_replace(replace(p, ',', ' '), ' $', ''), '') AS cs FROM kg_clean),
v AS (SELECT s, array_to_string(list_filter(cs, lambda c, i: list_position(cs, c) = i), '') AS v FROM v0)
SELECT s AS entity, string_agg(v, ' ' ORDER BY v) AS attributes FROM v GROUP BY s
