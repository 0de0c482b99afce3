-- standalone: scans, baskets and sales per store and sale day from the till feed.
SELECT f.store_id, CAST(f.scan_ts AS DATE) AS sale_day, count(*) AS scans, count(DISTINCT f.basket_seq) AS baskets,
       CAST(coalesce(sum(round_even(f.qty * CASE WHEN regexp_full_match(p.price, '-?[0-9]+(\.[0-9]+)?')
                                            THEN TRY_CAST(p.price AS DECIMAL(18,4)) END, 2)), 0) AS DECIMAL(28,2)) AS sales
FROM (SELECT DISTINCT * FROM till_feed) f LEFT JOIN product_list p ON p.line_no = f.product_id
GROUP BY f.store_id, CAST(f.scan_ts AS DATE)
