SELECT DISTINCT id AS entity,
       regexp_extract(id, '([^/]*)/*$', 1) || ' ' ||
       replace(replace(regexp_replace(replace(concat_ws(' ', title, authors, venue, year), ',', ' '), ' $', ''), '/', ''), ' - ', ' ') AS attributes
FROM (SELECT DISTINCT * FROM pubs_left)
