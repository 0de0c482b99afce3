-- standalone: till scans widened to raw sale lines with one id per basket.
SELECT strftime(CAST(f.scan_ts AS DATE), '%d-%m-%Y') AS start,
       strftime(CAST(f.scan_ts AS DATE), '%Y-%m-%d') || 'T' || strftime(b.first_ts, '%H-%M-%S-%f') || '_'
         || CAST(965 * f.basket_seq AS VARCHAR) || '_' || CAST(f.basket_seq AS VARCHAR) AS tranId,
       p.description, p.category, s.store_name, CAST(f.qty AS VARCHAR) AS qty, p.price,
       n.fs_name, n.ls_name, CAST(f.member_id AS VARCHAR) AS member_id,
       CAST(f.product_id AS VARCHAR) AS product_id, CAST(f.store_id AS VARCHAR) AS store_id
FROM (SELECT DISTINCT * FROM till_feed) f
JOIN (SELECT CAST(scan_ts AS DATE) AS day, basket_seq, min(scan_ts) AS first_ts
      FROM till_feed GROUP BY CAST(scan_ts AS DATE), basket_seq) b
  ON b.day = CAST(f.scan_ts AS DATE) AND b.basket_seq = f.basket_seq
LEFT JOIN shopper_names n ON n.line_no = f.member_id - 1000
LEFT JOIN product_list p ON p.line_no = f.product_id
LEFT JOIN store_list s ON s.store_id = f.store_id
