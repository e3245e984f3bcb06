WITH {{pub_sets}},
pred AS (SELECT left_id, right_id FROM p_capall WHERE distance < 0.447),
diff AS (
    SELECT left_id, right_id, 'missed' AS kind FROM (SELECT * FROM p_truth EXCEPT SELECT * FROM pred)
    UNION ALL
    SELECT left_id, right_id, 'extra' FROM (SELECT * FROM pred EXCEPT SELECT * FROM p_truth)
)
SELECT d.left_id, d.right_id, d.kind, c.distance
FROM diff d LEFT JOIN p_capall c USING (left_id, right_id)
