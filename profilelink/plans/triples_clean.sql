WITH {{kg_ctes}}
SELECT s, p, o FROM kg_clean
