SELECT DISTINCT id AS entity,
       regexp_replace(replace(concat_ws(' ', 'title ' || coalesce(title, 'null'), 'authors ' || coalesce(authors, 'null'),
                                        'venue ' || coalesce(venue, 'null'), 'year ' || coalesce(year, 'null')), ',', ' '), ' $', '') AS attributes
FROM (SELECT DISTINCT * FROM pubs_right)
