r_prof AS (
    SELECT DISTINCT id AS entity,
           replace(replace(regexp_replace(replace(concat_ws(' ', name, addr, city, phone, type), ',', ' '), ' $', ''), '/', ''), ' - ', ' ') AS attributes
    FROM (SELECT DISTINCT * FROM restaurants)
),
r_fw AS (
    SELECT entity, list_filter(list_filter(regexp_split_to_array(lower(attributes), '[ \t\n\r\f\v]'), lambda w: w <> ''),
                               lambda w: NOT list_contains({{stop_words}}, w)) AS fw
    FROM r_prof
),
r_toks AS (SELECT entity, unnest(fw) AS token FROM r_fw),
r_sets AS (SELECT entity, list_sort(list_distinct(list(token))) AS tokens FROM r_toks GROUP BY entity),
r_stats AS (SELECT token, count(*) AS term_freq FROM r_toks GROUP BY token),
r_vsize AS (SELECT count(DISTINCT token) AS n FROM r_toks WHERE token NOT IN ('-', '/')),
r_vocab AS (
    SELECT token FROM (SELECT token, row_number() OVER (ORDER BY term_freq DESC, token ASC) AS rank FROM r_stats)
    WHERE rank <= greatest(1, floor(0.70 * (SELECT n FROM r_vsize) + 0.5))
),
r_capped AS (
    SELECT entity, list_sort(list_distinct(list(token))) AS tokens FROM r_toks WHERE token IN (SELECT token FROM r_vocab) GROUP BY entity
),
r_pairs AS (
    SELECT a.entity AS entity1, b.entity AS entity2,
           1.0 - len(list_intersect(a.tokens, b.tokens)) / (len(a.tokens) + len(b.tokens) - len(list_intersect(a.tokens, b.tokens)))::DOUBLE AS distance
    FROM r_sets a JOIN r_sets b ON a.entity < b.entity
),
r_links AS (
    SELECT * FROM (
        SELECT a.entity AS entity1, b.entity AS entity2,
               1.0 - len(list_intersect(a.tokens, b.tokens)) / (len(a.tokens) + len(b.tokens) - len(list_intersect(a.tokens, b.tokens)))::DOUBLE AS distance
        FROM r_capped a JOIN r_capped b ON a.entity < b.entity
    ) WHERE distance < 0.40
),
r_edges AS (SELECT entity1 AS a, entity2 AS b FROM r_links UNION ALL SELECT entity2, entity1 FROM r_links),
r_reach(node, label) AS (
    SELECT entity, entity FROM r_capped
    UNION
    SELECT e.b, r.label FROM r_reach r JOIN r_edges e ON r.node = e.a
),
r_comp AS (SELECT node AS entity, min(label) AS cluster_id FROM r_reach GROUP BY node)
