WITH {{pub_sets}}
SELECT token, term_freq, rank FROM p_vocab
