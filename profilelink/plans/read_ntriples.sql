WITH {{kg_ctes}}
SELECT line_id, subject, predicate, object, object_kind, lang, datatype FROM kg_valid
