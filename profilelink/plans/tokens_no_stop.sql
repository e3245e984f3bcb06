WITH {{kg_ctes}}, {{kg_words}}
SELECT entity, filtered_words FROM kg_fw
