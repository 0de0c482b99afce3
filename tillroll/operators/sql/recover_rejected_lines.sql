, rejects AS (
  SELECT *, CASE WHEN regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(start, '%d-%m-%Y')::DATE
                 WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start, '%Y-%m-%d')::DATE END AS own_day,
    regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND own_day IS NOT NULL AS day_read,
    CASE WHEN regexp_full_match(qty, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(qty, '^-?[0-9]+') AS INTEGER) END AS own_qty,
    CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(18,4)) END AS own_price,
    CASE WHEN regexp_full_match(member_id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(member_id, '^-?[0-9]+') AS BIGINT) END AS own_member,
    CASE WHEN regexp_full_match(product_id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(product_id, '^-?[0-9]+') AS BIGINT) END AS own_product,
    CASE WHEN regexp_full_match(store_id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(store_id, '^-?[0-9]+') AS BIGINT) END AS own_store
  FROM pos_history
  WHERE NOT coalesce(day_read, false) OR tranId IS NULL OR description IS NULL OR category IS NULL OR store_name IS NULL OR fs_name IS NULL
    OR ls_name IS NULL OR own_qty IS NULL OR own_price IS NULL OR own_member IS NULL OR own_product IS NULL OR own_store IS NULL
), filled AS (
  SELECT coalesce(own_day, (SELECT any_value(tran_dt) FROM lines l WHERE l.tranId = r.tranId HAVING count(DISTINCT tran_dt) = 1)) AS tran_dt,
    tranId, description, category, store_name, own_qty AS qty, own_price AS price, fs_name, ls_name,
    coalesce(own_member, (SELECT any_value(member_id) FROM lines l WHERE l.tranId = r.tranId HAVING count(DISTINCT member_id) = 1)) AS member_id,
    own_product AS product_id,
    coalesce(own_store, (SELECT any_value(store_id) FROM lines l WHERE l.tranId = r.tranId HAVING count(DISTINCT store_id) = 1)) AS store_id
  FROM rejects r
), listed AS (
  SELECT f.tran_dt, f.tranId, coalesce(f.description, p.description) AS description, coalesce(f.category, p.category) AS category,
    coalesce(f.store_name, s.store_name) AS store_name, f.qty, coalesce(f.price, TRY_CAST(p.price AS DECIMAL(18,4))) AS price,
    coalesce(f.fs_name, n.fs_name) AS fs_name, coalesce(f.ls_name, n.ls_name) AS ls_name, f.member_id, f.product_id, f.store_id
  FROM filled f LEFT JOIN product_list p ON p.line_no = f.product_id LEFT JOIN store_list s ON s.store_id = f.store_id
  LEFT JOIN shopper_names n ON n.line_no = f.member_id - 1000
)
SELECT tran_dt, tranId, description, category,
  array_to_string(list_transform(string_split(lower(store_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS store_name, qty, price,
  array_to_string(list_transform(string_split(lower(fs_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS fs_name,
  array_to_string(list_transform(string_split(lower(ls_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS ls_name,
  member_id, product_id, store_id,
  array_to_string(list_transform(string_split(lower(fs_name || ' ' || ls_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS member_name,
  CAST(round_even(qty * price, 2) AS DECIMAL(18,2)) AS amt
FROM listed
WHERE tran_dt IS NOT NULL AND tranId IS NOT NULL AND description IS NOT NULL AND category IS NOT NULL AND store_name IS NOT NULL
  AND qty IS NOT NULL AND price IS NOT NULL AND fs_name IS NOT NULL AND ls_name IS NOT NULL AND member_id IS NOT NULL
  AND product_id IS NOT NULL AND store_id IS NOT NULL
