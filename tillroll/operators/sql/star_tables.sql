lines AS (
  SELECT * FROM (
    SELECT
      CASE WHEN regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
           THEN CAST(try_strptime(start, '%d-%m-%Y') AS DATE) END AS tran_dt,
      tranId, description, category,
      array_to_string(list_transform(string_split(lower(store_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS store_name,
      CASE WHEN regexp_full_match(qty, '-?[0-9]+(\.0+)?')
           THEN TRY_CAST(regexp_extract(qty, '^-?[0-9]+') AS INTEGER) END AS qty,
      CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(price AS DECIMAL(18,4)) END AS price,
      array_to_string(list_transform(string_split(lower(fs_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS fs_name,
      array_to_string(list_transform(string_split(lower(ls_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS ls_name,
      CASE WHEN regexp_full_match(member_id, '-?[0-9]+(\.0+)?')
           THEN TRY_CAST(regexp_extract(member_id, '^-?[0-9]+') AS BIGINT) END AS member_id,
      CASE WHEN regexp_full_match(product_id, '-?[0-9]+(\.0+)?')
           THEN TRY_CAST(regexp_extract(product_id, '^-?[0-9]+') AS BIGINT) END AS product_id,
      CASE WHEN regexp_full_match(store_id, '-?[0-9]+(\.0+)?')
           THEN TRY_CAST(regexp_extract(store_id, '^-?[0-9]+') AS BIGINT) END AS store_id,
      array_to_string(list_transform(string_split(lower(fs_name || ' ' || ls_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS member_name
    FROM pos_history
  ) t, LATERAL (SELECT CAST(round_even(t.qty * t.price, 2) AS DECIMAL(18,2)) AS amt)
  WHERE tran_dt IS NOT NULL AND tranId IS NOT NULL AND description IS NOT NULL
    AND category IS NOT NULL AND store_name IS NOT NULL AND qty IS NOT NULL
    AND price IS NOT NULL AND fs_name IS NOT NULL AND ls_name IS NOT NULL
    AND member_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
    AND member_name IS NOT NULL AND amt IS NOT NULL
),
hdr AS (
  SELECT tranId, store_id, member_id, tran_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY tranId ORDER BY tran_dt, store_id, member_id) AS rn FROM lines
  ) WHERE rn = 1
),
dtl AS (
  SELECT tranId, product_id, qty, amt, tran_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY tranId, product_id ORDER BY qty, amt, tran_dt) AS rn FROM lines
  ) WHERE rn = 1
),
member AS (
  SELECT member_id, fs_name, ls_name, store_name FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id
      ORDER BY tran_dt, tranId COLLATE "binary", fs_name COLLATE "binary", ls_name COLLATE "binary", store_name COLLATE "binary") AS rn FROM lines
  ) WHERE rn = 1
),
product AS (
  SELECT product_id, description, category, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY tran_dt, tranId COLLATE "binary", description COLLATE "binary", category COLLATE "binary", price) AS rn FROM lines
  ) WHERE rn = 1
),
params AS (
  -- as_of: the day after the last day of the history's complete rows;
  -- feed_end: the last scan day of the till feed.
  SELECT (SELECT max(CASE WHEN regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                          THEN CAST(try_strptime(start, '%d-%m-%Y') AS DATE) END) + 1
          FROM pos_history
          WHERE start IS NOT NULL AND tranId IS NOT NULL AND description IS NOT NULL AND category IS NOT NULL
            AND store_name IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL AND fs_name IS NOT NULL
            AND ls_name IS NOT NULL AND member_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
         ) AS as_of,
         (SELECT max(CAST(scan_ts AS DATE)) FROM till_feed) AS feed_end
)
