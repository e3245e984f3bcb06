WITH {{kg_ctes}}, {{kg_words}}
SELECT n AS vocab_size FROM kg_vsize
