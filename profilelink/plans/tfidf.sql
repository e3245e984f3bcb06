WITH {{kg_ctes}}, {{kg_words}},
tf AS (SELECT entity, token, count(*) AS tf FROM kg_toks GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n AS (SELECT count(*) AS n FROM kg_prof)
SELECT entity, token, tf, tf * ln(((SELECT n FROM n) + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (token)
