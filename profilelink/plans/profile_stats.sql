WITH {{kg_ctes}},
per_s AS (SELECT s, count(*) AS n FROM kg_clean GROUP BY s)
SELECT (SELECT count(*) FROM kg_status) AS n_lines,
       (SELECT count(*) FROM kg_status WHERE status = 'skipped') AS n_skipped,
       (SELECT count(*) FROM kg_status WHERE status = 'malformed') AS n_malformed,
       (SELECT count(*) FROM kg_status WHERE status = 'valid') AS n_valid,
       (SELECT count(*) FROM kg_distinct) AS n_distinct_triples,
       (SELECT coalesce(sum(n), 0) FROM per_s) AS n_clean_facts,
       (SELECT count(*) FROM per_s) AS n_subjects,
       (SELECT coalesce(max(n), 0) FROM per_s) AS max_facts_per_subject
