, active AS (
  SELECT DISTINCT member_id FROM lines WHERE tran_dt >= (SELECT date_trunc('year', as_of - 1) FROM params)
), numbered AS (
  SELECT *, CASE WHEN regexp_full_match(member_id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(member_id, '^-?[0-9]+') AS BIGINT) END AS member
  FROM pos_history
), marked AS (
  SELECT *, coalesce(CASE WHEN member IS NOT NULL THEN member IN (FROM active)
    ELSE tranId IN (SELECT tranId FROM numbered WHERE tranId IS NOT NULL AND member IN (FROM active)) END, false) AS keep
  FROM numbered
)
SELECT start, tranId, description, category, store_name, qty, price,
  CASE WHEN keep OR fs_name IS NULL THEN fs_name ELSE 'anonymous' END AS fs_name,
  CASE WHEN keep OR ls_name IS NULL THEN ls_name ELSE 'member' END AS ls_name,
  CASE WHEN keep OR member IS NULL THEN member_id ELSE '0' END AS member_id, product_id, store_id
FROM marked
