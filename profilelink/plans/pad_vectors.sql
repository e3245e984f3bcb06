WITH t AS (SELECT vec_id, list_filter(string_split_regex(trim(line), ' +'), lambda x: x <> '') AS toks FROM vector_text),
v AS (
    SELECT vec_id, list_transform(toks, lambda x: x::DOUBLE) AS vals, len(toks) AS n
    FROM t WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'))) = 0
)
SELECT vec_id, list_concat(vals, list_transform(range((SELECT max(n) FROM v) - n), lambda i: 0.0::DOUBLE)) AS "values" FROM v
