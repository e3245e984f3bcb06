WITH prof AS (
    SELECT 'restaurants_' || id AS entity, 'restaurants' AS source,
           replace(replace(regexp_replace(replace(concat_ws(' ', name, addr, city, phone, type), ',', ' '), ' $', ''), '/', ''), ' - ', ' ') AS attributes
    FROM restaurants
    UNION ALL
    SELECT 'pubs_left_' || id, 'pubs_left',
           replace(replace(regexp_replace(replace(concat_ws(' ', title, authors, venue, year), ',', ' '), ' $', ''), '/', ''), ' - ', ' ')
    FROM pubs_left
    UNION ALL
    SELECT 'pubs_right_' || id, 'pubs_right',
           replace(replace(regexp_replace(replace(concat_ws(' ', title, authors, venue, year), ',', ' '), ' $', ''), '/', ''), ' - ', ' ')
    FROM pubs_right
)
SELECT DISTINCT entity, source, attributes FROM prof
