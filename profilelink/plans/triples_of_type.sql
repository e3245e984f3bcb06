WITH {{kg_ctes}},
typed AS (SELECT DISTINCT s FROM kg_clean WHERE p = '22-rdf-syntax-ns#type' AND o IN ('Person'))
SELECT s, p, o FROM kg_clean WHERE s IN (SELECT s FROM typed)
