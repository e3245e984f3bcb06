WITH {{kg_ctes}}, {{kg_words}}
SELECT token, term_freq, doc_freq, rank FROM kg_vocab
