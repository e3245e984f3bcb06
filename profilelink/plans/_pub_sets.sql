p_left AS (
    SELECT DISTINCT id AS entity,
           replace(replace(regexp_replace(replace(concat_ws(' ', title, authors, venue, year), ',', ' '), ' $', ''), '/', ''), ' - ', ' ') AS attributes
    FROM (SELECT DISTINCT * FROM pubs_left)
),
p_right AS (
    SELECT DISTINCT id AS entity,
           replace(replace(regexp_replace(replace(concat_ws(' ', title, authors, venue, year), ',', ' '), ' $', ''), '/', ''), ' - ', ' ') AS attributes
    FROM (SELECT DISTINCT * FROM pubs_right)
),
p_ltoks AS (
    SELECT entity, unnest(list_filter(list_filter(regexp_split_to_array(lower(attributes), '[ \t\n\r\f\v]'), lambda w: w <> ''),
                                      lambda w: NOT list_contains({{stop_words}}, w))) AS token FROM p_left
),
p_rtoks AS (
    SELECT entity, unnest(list_filter(list_filter(regexp_split_to_array(lower(attributes), '[ \t\n\r\f\v]'), lambda w: w <> ''),
                                      lambda w: NOT list_contains({{stop_words}}, w))) AS token FROM p_right
),
p_joint AS (SELECT DISTINCT entity, attributes FROM (SELECT * FROM p_left UNION ALL SELECT * FROM p_right)),
p_jtoks AS (
    SELECT entity, unnest(list_filter(list_filter(regexp_split_to_array(lower(attributes), '[ \t\n\r\f\v]'), lambda w: w <> ''),
                                      lambda w: NOT list_contains({{stop_words}}, w))) AS token FROM p_joint
),
p_jstats AS (SELECT token, count(*) AS term_freq FROM p_jtoks GROUP BY token),
p_jvsize AS (SELECT count(DISTINCT token) AS n FROM p_jtoks WHERE token NOT IN ('-', '/')),
p_vocab AS (
    SELECT * FROM (SELECT token, term_freq, row_number() OVER (ORDER BY term_freq DESC, token ASC) AS rank FROM p_jstats)
    WHERE rank <= greatest(1, floor(0.65 * (SELECT n FROM p_jvsize) + 0.5))
),
p_lsets AS (SELECT entity, list_sort(list_distinct(list(token))) AS tokens FROM p_ltoks GROUP BY entity),
p_rsets AS (SELECT entity, list_sort(list_distinct(list(token))) AS tokens FROM p_rtoks GROUP BY entity),
p_lcap AS (SELECT entity, list_sort(list_distinct(list(token))) AS tokens FROM p_ltoks WHERE token IN (SELECT token FROM p_vocab) GROUP BY entity),
p_rcap AS (SELECT entity, list_sort(list_distinct(list(token))) AS tokens FROM p_rtoks WHERE token IN (SELECT token FROM p_vocab) GROUP BY entity),
p_all AS (
    SELECT a.entity AS left_id, b.entity AS right_id,
           1.0 - len(list_intersect(a.tokens, b.tokens)) / (len(a.tokens) + len(b.tokens) - len(list_intersect(a.tokens, b.tokens)))::DOUBLE AS distance
    FROM p_lsets a, p_rsets b
),
p_capall AS (
    SELECT a.entity AS left_id, b.entity AS right_id,
           1.0 - len(list_intersect(a.tokens, b.tokens)) / (len(a.tokens) + len(b.tokens) - len(list_intersect(a.tokens, b.tokens)))::DOUBLE AS distance
    FROM p_lcap a, p_rcap b
),
p_truth AS (SELECT DISTINCT left_id, right_id FROM pub_truth WHERE left_id IS NOT NULL AND right_id IS NOT NULL)
