WITH RECURSIVE {{restaurant_sets}},
grouped AS (
    SELECT DISTINCT r.*, coalesce(c.cluster_id, r.id) AS grp FROM restaurants r LEFT JOIN r_comp c ON c.entity = r.id WHERE r.id IS NOT NULL
),
votes AS (SELECT grp, col, value, count(DISTINCT id) AS n FROM (UNPIVOT grouped ON name, addr, city, phone, type INTO NAME col VALUE value) GROUP BY ALL),
best AS (SELECT grp, col, value FROM votes QUALIFY row_number() OVER (PARTITION BY grp, col ORDER BY n DESC, value) = 1)
SELECT min(id) AS id, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS n_records,
       (SELECT value FROM best b WHERE b.grp = g.grp AND col = 'name') AS name,
       (SELECT value FROM best b WHERE b.grp = g.grp AND col = 'addr') AS addr,
       (SELECT value FROM best b WHERE b.grp = g.grp AND col = 'city') AS city,
       (SELECT value FROM best b WHERE b.grp = g.grp AND col = 'phone') AS phone,
       (SELECT value FROM best b WHERE b.grp = g.grp AND col = 'type') AS type
FROM grouped g GROUP BY grp
