WITH {{kg_ctes}}, {{kg_words}}
SELECT t.entity, t.token, v.rank - 1 AS vocab_index, count(*) AS count
FROM kg_toks t JOIN kg_vocab v USING (token) GROUP BY t.entity, t.token, v.rank
