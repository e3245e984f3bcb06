WITH t AS (SELECT vec_id, list_filter(string_split_regex(trim(line), ' +'), lambda x: x <> '') AS toks FROM vector_text)
SELECT vec_id, list_transform(toks, lambda x: x::DOUBLE) AS "values", len(toks) AS n_values
FROM t WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'))) = 0
