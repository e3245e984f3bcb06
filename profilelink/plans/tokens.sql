WITH {{kg_ctes}}, {{kg_words}}
SELECT entity, words FROM kg_words
