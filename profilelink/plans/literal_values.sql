WITH {{kg_ctes}},
lits AS (
    SELECT object AS lexical, lang, datatype, count(*) AS n_facts
    FROM kg_valid WHERE object_kind = 'literal' GROUP BY ALL
)
SELECT lexical, lang, datatype,
       CASE WHEN contains(datatype, '#')
             AND regexp_extract(datatype, '#([^#]*)$', 1) IN ('integer', 'nonNegativeInteger', 'float', 'double', 'decimal', 'gYear')
             AND regexp_full_match(lexical, '[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*')
            THEN TRY_CAST(trim(lexical) AS DOUBLE) END AS number,
       n_facts
FROM lits
