SELECT concat_ws(chr(9) || chr(9), 'restaurants_' || id, coalesce(name, 'null'), coalesce(addr, 'null'), coalesce(city, 'null'),
                 coalesce(phone, 'null'), coalesce(type, 'null')) AS line
FROM restaurants
