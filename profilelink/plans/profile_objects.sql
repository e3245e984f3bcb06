WITH {{kg_ctes}}
SELECT s AS entity, string_agg(regexp_replace(replace(o, ',', ' '), ' $', ''), ' ' ORDER BY regexp_replace(replace(o, ',', ' '), ' $', '')) AS attributes
FROM kg_clean GROUP BY s
