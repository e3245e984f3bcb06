SELECT DISTINCT trim(left_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS left_id,
                trim(right_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS right_id
FROM pub_truth
WHERE left_id IS NOT NULL AND right_id IS NOT NULL
  AND trim(left_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) <> ''
  AND trim(right_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) <> ''
