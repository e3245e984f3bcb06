kg_trim AS (
    SELECT line_id, source, line, loaded_at,
           regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS t
    FROM kg_lines
),
kg_status AS (
    SELECT *,
           CASE WHEN t = '' OR starts_with(t, '#') THEN 'skipped'
                WHEN regexp_full_match(t, '(<[^ \t<>"]*>|_:[^ \t<>"]+)[ \t]+<[^ \t<>"]*>[ \t]+(<[^ \t<>"]*>|_:[^ \t<>"]+|"(?:[^"\\]|\\.)*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^ \t<>"]*>)?)[ \t]*\.(?:[ \t]*#.*)?') THEN 'valid'
                ELSE 'malformed' END AS status
    FROM kg_trim
),
kg_parts AS (
    SELECT line_id, source, loaded_at,
           regexp_extract(t, '^([^ \t]+)', 1) AS s_raw,
           regexp_extract(t, '^[^ \t]+[ \t]+([^ \t]+)', 1) AS p_raw,
           regexp_extract(t, '^[^ \t]+[ \t]+[^ \t]+[ \t]+(.*)$', 1) AS rest
    FROM kg_status WHERE status = 'valid'
),
kg_lex AS (
    SELECT *,
           CASE WHEN starts_with(rest, '<') THEN 'iri' WHEN starts_with(rest, '_:') THEN 'blank' ELSE 'literal' END AS object_kind,
           CASE WHEN starts_with(rest, '"') THEN regexp_extract(rest, '^"((?:[^"\\]|\\.)*)"', 1) END AS lex_raw
    FROM kg_parts
),
kg_valid AS (
    SELECT line_id, source, loaded_at,
           CASE WHEN starts_with(s_raw, '<') THEN substr(s_raw, 2, length(s_raw) - 2) ELSE s_raw END AS subject,
           substr(p_raw, 2, length(p_raw) - 2) AS predicate,
           CASE object_kind
                WHEN 'iri' THEN regexp_extract(rest, '^<([^>]*)>', 1)
                WHEN 'blank' THEN regexp_extract(rest, '^(_:[^ \t<>"]+?)[ \t]*\.(?:[ \t]*#.*)?$', 1)
                ELSE CASE WHEN strpos(lex_raw, '\') = 0 THEN lex_raw ELSE array_to_string(list_transform(
                    regexp_extract_all(lex_raw, '((?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\.|[^\\]+|\\)', 1),
                    lambda p: CASE WHEN starts_with(p, '\u') THEN array_to_string(list_transform(regexp_extract_all(p, '[0-9A-Fa-f]{4}'), lambda h: chr(('0x' || h)::INTEGER)), '')
                              WHEN starts_with(p, '\U') THEN chr(('0x' || substr(p, 3, 8))::INTEGER)
                              WHEN p = '\n' THEN chr(10) WHEN p = '\t' THEN chr(9) WHEN p = '\r' THEN chr(13)
                              WHEN p = '\b' THEN chr(8) WHEN p = '\f' THEN chr(12)
                              WHEN p = '\"' THEN '"' WHEN p = '\\' THEN '\' WHEN p = '\''' THEN ''''
                              ELSE p END), '') END
           END AS object,
           object_kind,
           CASE WHEN object_kind = 'literal' AND starts_with(substr(rest, length(lex_raw) + 3), '@')
                THEN regexp_extract(substr(rest, length(lex_raw) + 3), '^@([A-Za-z0-9-]+)', 1) END AS lang,
           CASE WHEN object_kind = 'literal' AND starts_with(substr(rest, length(lex_raw) + 3), '^^')
                THEN regexp_extract(substr(rest, length(lex_raw) + 3), '^\^\^<([^>]*)>', 1) END AS datatype
    FROM kg_lex
),
kg_distinct AS (
    SELECT DISTINCT subject, predicate, object, object_kind, lang, datatype FROM kg_valid
),
kg_clean AS (
    SELECT subject, predicate, object, object_kind, lang, datatype,
           regexp_extract(subject, '([^/]*)/*$', 1) AS s,
           regexp_extract(predicate, '([^/]*)/*$', 1) AS p,
           CASE WHEN object_kind = 'iri' THEN regexp_extract(object, '([^/]*)/*$', 1) ELSE object END AS o
    FROM kg_distinct
    WHERE NOT (contains(predicate, 'birthDate') OR contains(predicate, 'deathDate') OR contains(predicate, 'date') OR contains(predicate, 'highlights'))
      AND NOT (object_kind = 'literal' AND lang IS NOT NULL AND lang <> 'en')
      AND object_kind <> 'blank' AND NOT starts_with(subject, '_:')
)
