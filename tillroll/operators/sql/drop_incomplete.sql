-- standalone: raw lines without nulls.
SELECT * FROM pos_history
WHERE start IS NOT NULL AND tranId IS NOT NULL AND description IS NOT NULL AND category IS NOT NULL
  AND store_name IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL AND fs_name IS NOT NULL
  AND ls_name IS NOT NULL AND member_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
