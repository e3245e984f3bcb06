kg_prof AS (
    SELECT s AS entity, string_agg(regexp_replace(replace(o, ',', ' '), ' $', ''), ' ' ORDER BY regexp_replace(replace(o, ',', ' '), ' $', '')) AS attributes
    FROM kg_clean GROUP BY s
),
kg_words AS (
    SELECT entity, list_filter(regexp_split_to_array(lower(attributes), '[ \t\n\r\f\v]'), lambda w: w <> '') AS words FROM kg_prof
),
kg_fw AS (
    SELECT entity, list_filter(words, lambda w: NOT list_contains({{stop_words}}, w)) AS filtered_words FROM kg_words
),
kg_toks AS (SELECT entity, unnest(filtered_words) AS token FROM kg_fw),
kg_stats AS (SELECT token, count(*) AS term_freq, count(DISTINCT entity) AS doc_freq FROM kg_toks GROUP BY token),
kg_vsize AS (SELECT count(DISTINCT token) AS n FROM kg_toks WHERE token NOT IN ('-', '/')),
kg_vocab AS (
    SELECT * FROM (SELECT token, term_freq, doc_freq, row_number() OVER (ORDER BY term_freq DESC, token ASC) AS rank FROM kg_stats)
    WHERE rank <= greatest(1, floor(0.70 * (SELECT n FROM kg_vsize) + 0.5))
)
