WITH {{pub_sets}},
pred AS (SELECT left_id, right_id FROM p_capall WHERE distance < 0.447),
c AS (SELECT (SELECT count(*) FROM pred) AS n_pred, (SELECT count(*) FROM p_truth) AS n_truth,
             (SELECT count(*) FROM pred JOIN p_truth USING (left_id, right_id)) AS tp)
SELECT n_pred, n_truth, tp,
       CASE WHEN n_pred > 0 THEN tp / n_pred END AS precision,
       CASE WHEN n_truth > 0 THEN tp / n_truth END AS recall,
       CASE WHEN tp > 0 THEN 2 * (tp / n_pred) * (tp / n_truth) / ((tp / n_pred) + (tp / n_truth)) END AS f1
FROM c
