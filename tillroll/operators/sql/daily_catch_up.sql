-- standalone: complete history rows plus complete feed lines after the mark, up to the feed's last day.
WITH hist AS (
  SELECT * FROM pos_history
  WHERE start IS NOT NULL AND tranId IS NOT NULL AND description IS NOT NULL AND category IS NOT NULL
    AND store_name IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL AND fs_name IS NOT NULL
    AND ls_name IS NOT NULL AND member_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
),
mark AS (
  SELECT max(CASE WHEN regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  THEN CAST(try_strptime(start, '%d-%m-%Y') AS DATE) END) AS m FROM hist
),
feed AS (
  SELECT strftime(CAST(f.scan_ts AS DATE), '%d-%m-%Y') AS start,
         strftime(CAST(f.scan_ts AS DATE), '%Y-%m-%d') || 'T' || strftime(b.first_ts, '%H-%M-%S-%f') || '_'
           || CAST(965 * f.basket_seq AS VARCHAR) || '_' || CAST(f.basket_seq AS VARCHAR) AS tranId,
         p.description, p.category, s.store_name, CAST(f.qty AS VARCHAR) AS qty, p.price,
         n.fs_name, n.ls_name, CAST(f.member_id AS VARCHAR) AS member_id,
         CAST(f.product_id AS VARCHAR) AS product_id, CAST(f.store_id AS VARCHAR) AS store_id,
         CAST(f.scan_ts AS DATE) AS day
  FROM (SELECT DISTINCT * FROM till_feed) f
  JOIN (SELECT CAST(scan_ts AS DATE) AS day, basket_seq, min(scan_ts) AS first_ts
        FROM till_feed GROUP BY CAST(scan_ts AS DATE), basket_seq) b
    ON b.day = CAST(f.scan_ts AS DATE) AND b.basket_seq = f.basket_seq
  LEFT JOIN shopper_names n ON n.line_no = f.member_id - 1000
  LEFT JOIN product_list p ON p.line_no = f.product_id
  LEFT JOIN store_list s ON s.store_id = f.store_id
)
SELECT * FROM hist
UNION ALL
SELECT start, tranId, description, category, store_name, qty, price, fs_name, ls_name, member_id, product_id, store_id
FROM feed, mark
WHERE (mark.m IS NULL OR feed.day > mark.m) AND feed.day <= (SELECT max(CAST(scan_ts AS DATE)) FROM till_feed)
  AND start IS NOT NULL AND tranId IS NOT NULL AND description IS NOT NULL AND category IS NOT NULL
  AND store_name IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL AND fs_name IS NOT NULL
  AND ls_name IS NOT NULL AND member_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
