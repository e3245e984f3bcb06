WITH {{pub_sets}}
SELECT left_id, right_id, distance FROM p_capall WHERE distance < 0.447
