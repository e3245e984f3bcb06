WITH {{pub_sets}}
SELECT left_id, right_id, distance FROM p_all WHERE distance < 0.447
